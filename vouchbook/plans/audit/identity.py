"""Entity resolution for the referrer names and codes entered on referrals.

Neither field is a reliable key: names are shared, shortened and misspelt, and codes are mistyped or missing. Each
*mention* (a distinct name and code pair) is matched against a registry with one code and one canonical name per
referrer. Mentions are never linked to each other, so a single bad row cannot merge two referrers.

``matched_by`` records the matching rule, from strongest to weakest:

``code_and_name``  the name matches the code's owner, allowing for typos or missing trailing words
``mistyped_code``  the name matches a referrer whose code differs by one typo
``name``           the code is missing or belongs to someone else, and the name has one clear match
``code``           the name is missing or unmatched, so the code is used as entered
``unresolved``     the code is missing, and the name is missing, unmatched or ambiguous
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import most_frequent, sum_or_zero
from vouchbook.functions.names import fold_name
from vouchbook.operators.normalize import select_distinct_referrals
from vouchbook.operators.ranking import with_global_position
from vouchbook.operators.similarity import find_one_edit_pairs
from vouchbook.operators.skew import lookup_join
from vouchbook.schema import CODE, COUNT, REFERRER
from vouchbook.workspace import materialize

REFERRER_CODE = "referrer_code"

# Maximum Levenshtein distance between an entered name and the name of the code's owner.
_MAX_EDIT_DISTANCE = 2
# When several referrers share a name, the minimum share of their referrals that one needs to be chosen as the match.
_DOMINANT_SHARE = 0.8


def resolve_referrers(referrals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per mention with its ``n_referrals`` and resolved ``referrer_code`` and ``referrer_name``."""
    mentions = materialize(
        select_distinct_referrals(referrals, REFERRER, CODE)
        .groupBy(REFERRER, CODE)
        .agg(F.count("*").alias("n_referrals"))
        .withColumn("key", _match_key(F.col(REFERRER)))
    )
    registry = materialize(_build_referrer_registry(mentions, subscriptions))

    code_owners = registry.select(CODE, F.col("key").alias("owner_key"), "standing")
    compared = lookup_join(mentions, code_owners, CODE).withColumn(
        "agrees", _names_match(F.col("key"), F.col("owner_key"))
    )
    is_confirmed = F.col("agrees") & F.col("standing.is_subscriber")
    unconfirmed = materialize(
        compared.where(F.col("key").isNotNull() & ~is_confirmed)
        .select("key", CODE, "agrees", "standing")
        .distinct()
    )
    best_matches = _select_best_candidates(unconfirmed, registry).select(
        F.struct("key", CODE).alias("mention"), "verdict"
    )

    default_rule = (
        F.when(F.col("agrees"), "code_and_name")
        .when(F.col(CODE).isNotNull(), "code")
        .otherwise("unresolved")
    )
    resolved = lookup_join(
        compared.withColumn("mention", F.struct("key", CODE)), best_matches, "mention"
    ).select(
        REFERRER,
        CODE,
        "n_referrals",
        F.coalesce("verdict.matched_by", default_rule).alias("matched_by"),
        F.coalesce(f"verdict.standing.{CODE}", CODE).alias(REFERRER_CODE),
    )
    return lookup_join(
        resolved,
        registry.select(CODE, "name").toDF(REFERRER_CODE, "referrer_name"),
        REFERRER_CODE,
    )


def rank_resolved_referrers(resolved: DataFrame) -> DataFrame:
    """Rank referrers by referral count, grouping by resolved identity instead of name. Each referral counts once."""
    counts = (
        resolved.where(F.col(REFERRER_CODE).isNotNull())
        .groupBy(REFERRER_CODE, "referrer_name")
        .agg(F.count("*").alias("n_mentions"), F.sum("n_referrals").alias(COUNT))
    )
    return with_global_position(counts, tie_break=REFERRER_CODE)


def _build_referrer_registry(
    mentions: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return one row per code with its most frequent name on subscriptions, falling back to that on referrals.

    ``standing`` ranks candidates by subscriber status, then referral count, so real codes outrank mistyped variants.
    """
    customer_name = F.col("nombre_del_cliente")
    subscriber_names = subscriptions.groupBy(
        CODE, F.when(F.trim(customer_name) != "", customer_name).alias("holder")
    ).count()
    mention_names = mentions.select(
        CODE,
        F.when(F.col("key").isNotNull(), F.col(REFERRER)).alias("written"),
        "n_referrals",
    )
    is_subscriber = F.count("holder") > 0
    priority = F.struct(
        is_subscriber.alias("is_subscriber"),
        sum_or_zero("n_referrals").alias("n_referrals"),
        CODE,
    )
    return (
        subscriber_names.unionByName(mention_names, allowMissingColumns=True)
        .where(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(
            F.coalesce(
                most_frequent("holder", "count"),
                most_frequent("written", "n_referrals"),
            ).alias("name"),
            priority.alias("standing"),
        )
        .withColumn("key", _match_key(F.col("name")))
    )


def _select_best_candidates(unconfirmed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the best candidate (``verdict``), if any, per unconfirmed mention, by rule strength then ``standing``."""
    name_matches = materialize(
        lookup_join(
            unconfirmed.select("key", CODE),
            _match_known_names(unconfirmed, registry),
            "key",
            "inner",
        )
    )
    referrers = registry.select(F.col("key").alias("known"), "standing")
    referrers = lookup_join(
        referrers, name_matches.select("known").distinct(), "known", "left_semi"
    )

    entered_code = F.col(CODE)
    candidate_code = F.col("standing")[CODE]
    adjacent_codes = F.array(
        F.try_subtract(entered_code, F.lit(1)), F.try_add(entered_code, F.lit(1))
    ).cast("array<string>")
    mention_blocks = name_matches.withColumn(
        "stem", F.explode(F.concat(_code_blocking_keys(entered_code), adjacent_codes))
    )
    code_matches = mention_blocks.join(
        referrers.withColumn("stem", F.explode(_code_blocking_keys(candidate_code))),
        ["known", "stem"],
    )

    referral_count = F.col("standing.n_referrals")
    is_unambiguous = (F.count("*") == 1) | (
        F.try_divide(F.max(referral_count), F.sum(referral_count)) >= _DOMINANT_SHARE
    )
    dominant_referrers = (
        referrers.groupBy("known")
        .agg(F.when(is_unambiguous, F.max("standing")).alias("standing"))
        .dropna()
    )

    def score_candidates(
        candidates: DataFrame, strength: int, matched_by: str
    ) -> DataFrame:
        match_score = F.struct(
            F.lit(strength).alias("strength"),
            "standing",
            F.lit(matched_by).alias("matched_by"),
        )
        return candidates.select("key", CODE, match_score.alias("verdict"))

    return (
        score_candidates(unconfirmed.where("agrees"), 2, "code_and_name")
        .union(
            score_candidates(
                code_matches.where(entered_code != candidate_code), 2, "mistyped_code"
            )
        )
        .union(
            score_candidates(
                lookup_join(name_matches, dominant_referrers, "known", "inner"),
                1,
                "name",
            )
        )
        .groupBy("key", CODE)
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_known_names(unconfirmed: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each unconfirmed name to a registry name (``known``).

    Exact matches take precedence. Otherwise, exactly one registry name must differ by one edit or an extra last word.
    """
    mention_names = unconfirmed.select("key").distinct()
    known_names = registry.select(F.col("key").alias("known")).dropna()
    without_last_word = F.regexp_extract("known", r"^([^ ]+ .+) [^ ]+$", 1)
    name_variants = known_names.withColumn(
        "key", F.explode(F.array("known", without_last_word))
    )
    variant_matches = materialize(
        lookup_join(name_variants, mention_names, "key", "left_semi").distinct()
    )

    is_exact_match = F.col("known") == F.col("key")
    unmatched_names = mention_names.join(
        variant_matches.where(is_exact_match), "key", "left_anti"
    )
    fuzzy_matches = find_one_edit_pairs(
        unmatched_names, known_names.distinct().toDF("key"), "key"
    ).toDF("key", "known")
    resolved_name = F.when(F.bool_or(is_exact_match), F.col("key")).when(
        F.count("*") == 1, F.min("known")
    )
    return (
        variant_matches.unionByName(fuzzy_matches)
        .groupBy("key")
        .agg(resolved_name.alias("known"))
        .dropna()
    )


def _match_key(name: Column) -> Column:
    """Normalize a name and strip parenthesized text and symbols. Return null if the result is empty."""
    normalized = F.trim(
        F.regexp_replace(fold_name(name), r"(?:\([^()]*\)|[^\p{L}\p{N}])++", " ")
    )
    return F.when(normalized != "", normalized)


def _names_match(left: Column, right: Column) -> Column:
    is_prefix = F.startswith(left, F.concat(right, F.lit(" "))) | F.startswith(
        right, F.concat(left, F.lit(" "))
    )
    return F.coalesce(
        (left == right)
        | is_prefix
        | (F.levenshtein(left, right, _MAX_EDIT_DISTANCE) >= 0),
        F.lit(False),
    )


def _code_blocking_keys(code: Column) -> Column:
    """Return the code and each of its single-digit deletions as blocking keys.

    Two codes share a key if one digit was substituted, deleted, inserted or moved.
    """
    digits = code.cast("string")
    return F.transform(
        F.sequence(F.lit(1), F.length(digits) + 1),
        lambda pos: F.overlay(digits, F.lit(""), pos, 1),
    )
