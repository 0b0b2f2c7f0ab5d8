"""Resolving mentions to people. All names and codes are made up, and corrupted on purpose."""

from random import Random

import pytest

from tests.support.compare import run_reference_sql
from tests.support.sheets import make_dataframe
from vouchbook.catalog import QUERIES
from vouchbook.plans.audit.identity import rank_resolved_referrers, resolve_referrers
from vouchbook.schema import CODE, REFERRER

ACCOUNT_HOLDERS = [
    (104517, "Ana Peña Ruiz"),
    (104517, None),
    (104518, "Beto Soto Mora"),
    (220931, "Eli Vera"),
    (873402, "Eli Vera"),
    (355599, "Iris Luna Paz"),
    (761284, None),
]
# (input name, input code, referral count, expected referrer code, expected match rule)
REFERRER_CASES = [
    ("Ana Peña Ruiz", 104517, 9, 104517, "code_and_name"),
    ("ANA  PENA RUIZ (titular) \N{GLOWING STAR}", 104517, 1, 104517, "code_and_name"),
    ("Ana Peña", 104517, 1, 104517, "code_and_name"),
    ("Ana Pña Ruis", 104517, 1, 104517, "code_and_name"),
    (None, 104517, 1, 104517, "code"),
    ("Someone Unheard Of", 104517, 1, 104517, "code"),
    ("Ana Peña Ruiz", 104518, 2, 104517, "mistyped_code"),
    ("Ana Peña Ruiz", 140517, 1, 104517, "mistyped_code"),
    ("Iris Luna Paz", 355600, 1, 355599, "mistyped_code"),
    ("Ana Peña Ruiz", 355599, 1, 104517, "name"),
    ("ana peña ruiz", None, 1, 104517, "name"),
    ("Ana Peña Ruizz", None, 1, 104517, "name"),
    ("Beto Soto", None, 1, 104518, "name"),
    ("Eli Vera", 220931, 3, 220931, "code_and_name"),
    ("Eli Vera", 873402, 2, 873402, "code_and_name"),
    ("Eli Vera", 873403, 1, 873402, "mistyped_code"),
    ("Eli Vera", None, 1, None, "unresolved"),
    ("Omar Gil", 761284, 4, 761284, "code_and_name"),
    ("Omar Gil", 761285, 1, 761284, "mistyped_code"),
    ("Nobody Known", None, 1, None, "unresolved"),
    (" ", None, 1, None, "unresolved"),
    (None, None, 1, None, "unresolved"),
]


def resolve(spark, mentions, account_holders):
    rows = [(referral_id, *mention) for referral_id, mention in enumerate(mentions)]
    referrals_df = make_dataframe(
        spark, rows + rows[:3], f"referral_id bigint, {REFERRER} string, {CODE} bigint"
    )
    subscriptions_df = make_dataframe(
        spark, account_holders, f"{CODE} bigint, nombre_del_cliente string"
    )
    return resolve_referrers(referrals_df.coalesce(2), subscriptions_df.coalesce(1))


@pytest.fixture(scope="module")
def resolved(spark):
    return resolve(
        spark,
        [
            (name, code)
            for name, code, n_referrals, *_ in REFERRER_CASES
            for _ in range(n_referrals)
        ],
        ACCOUNT_HOLDERS,
    )


def test_name_and_code_variants_resolve_to_expected_referrer(resolved):
    actual = resolved.select(
        REFERRER, CODE, "n_referrals", "referrer_code", "matched_by"
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(REFERRER_CASES, key=str)


def test_ranking_groups_by_resolved_referrer(resolved):
    assert rank_resolved_referrers(resolved).select(
        "referrer_name", "cuenta", "place"
    ).take(4) == [
        ("Ana Peña Ruiz", 20, 1),
        ("Omar Gil", 5, 2),
        ("Eli Vera", 3, 3),
        ("Eli Vera", 3, 4),
    ]


def test_resolution_outperforms_code_only_baseline(spark):
    rng = Random(11)
    name_tokens = ["".join(rng.choices("aeioulmnrst", k=6)).title() for _ in range(40)]
    names_by_code = {
        code: " ".join(rng.choices(name_tokens, k=3))
        for code in range(100_000, 101_000)
    }

    def make_noisy_mention(code):
        name = names_by_code[code]
        typo_index = rng.randrange(20)
        name_variants = [name] * 6 + [
            name.upper(),
            name[:typo_index] + name[typo_index + 1 :],
            name.rsplit(" ", 1)[0],
            None,
        ]
        return rng.choice(name_variants), rng.choice([code] * 8 + [code + 1, None])

    true_codes = rng.choices(list(names_by_code), k=5_000)
    mentions = [make_noisy_mention(code) for code in true_codes]
    resolved_codes = {
        (row[REFERRER], row[CODE]): row.referrer_code
        for row in resolve(spark, mentions, names_by_code.items()).collect()
    }
    assert sum(
        code == true_code for (_, code), true_code in zip(mentions, true_codes)
    ) < 0.82 * len(true_codes)
    assert sum(
        resolved_codes[mention] == true_code
        for mention, true_code in zip(mentions, true_codes)
    ) > 0.95 * len(true_codes)


def test_catalog_queries_count_each_referral_once(spark, awkward_dir):
    mentions = QUERIES["referrer_identity_resolution"](spark, awkward_dir).collect()
    referral_count = run_reference_sql(
        "SELECT count(*) AS n FROM records", awkward_dir
    ).n[0]
    assert sum(row.n_referrals for row in mentions) == referral_count
    ranking = QUERIES["top_referrers_by_person"](spark, awkward_dir).collect()
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert 0.9 * referral_count < sum(row.cuenta for row in ranking) <= referral_count
