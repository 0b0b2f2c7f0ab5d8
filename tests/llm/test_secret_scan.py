"""Test secret scanning. All credentials in this module are synthetic and grant no access."""

import hashlib
import math
import re
import string
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    check_and_collect_by_text,
    write_tables,
)
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries, secret_scan
from vouchbook.llm.automata import END_SYMBOL, infer_automaton
from vouchbook.llm.secret_scan import find_secrets, learn_formats, extract_credentials

HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
ALPHANUMERIC = string.ascii_letters + string.digits
CREDENTIAL_SCHEMA = "kind string, value string"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def generate_fake_secret(seed, alphabet, length, prefix=""):
    return prefix + "".join(Random(seed).choices(alphabet, k=length))


def find_reference_secrets(text):
    matches = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_query_reports_every_pattern_match_by_code_point(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "password",
        "API_KEY",
        "to\N{KELVIN SIGN}en",
        "ſecret",
        "Token",
        "=",
        "=",
        " : ",
        '"',
        "abc",
        " ",
        "\n",
    ]
    fragments += [
        "\N{GLOWING STAR}",
        "AKIA",
        generate_fake_secret(1, UPPER, 15),
        "7",
        generate_fake_secret(2, HEX, 23),
        "secret=x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " passwd:hunter2",
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
    ]
    rows = sorted(
        queries.secret_spans(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        ).collect()
    )
    for row, spans in zip(
        rows, (find_reference_secrets(text or "") for text in texts), strict=True
    ):
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans)
            for kind, *_ in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("inferred")
        ] == spans
    assert min(sum(row[column_index] for row in rows) for column_index in (1, 2, 3)) > 5


def test_state_merging_preserves_fixed_prefix_and_generalises_random_suffix():
    automaton = infer_automaton(
        generate_fake_secret(seed, HEX, 20, "zk_") for seed in range(300)
    )
    assert len(automaton.costs) <= 6
    assert [
        bytes(np.flatnonzero(costs > -12).tolist()) for costs in automaton.costs[:3]
    ] == [b"z", b"k", b"_"]
    assert np.exp(automaton.costs).sum(
        axis=1, where=automaton.costs > -12
    ) == pytest.approx(1)
    unseen = generate_fake_secret(999, HEX, 20)
    assert automaton.log_likelihood("zk_" + unseen) == pytest.approx(
        -20 * math.log(16), abs=6
    )
    assert automaton.log_likelihood("kz_" + unseen) < -100


def test_states_with_different_suffix_distributions_are_not_merged():
    examples = [
        generate_fake_secret(seed, *spec)
        for seed in range(200)
        for spec in (("01", 8, "d"), ("xy", 8, "l"))
    ]
    automaton = infer_automaton(examples)
    assert (
        automaton.log_likelihood("d01100110")
        > automaton.log_likelihood("l01100110") + 50
    )


def test_detects_unlabelled_credentials_by_format(spark):
    examples = [
        ("vendor", generate_fake_secret(seed, UPPER, 18, "zk_live_"))
        for seed in range(200)
    ]
    examples += [
        ("short hex", generate_fake_secret(seed, HEX, 18)) for seed in range(200)
    ] + [(None, "x"), ("vendor", None)]
    unseen = [
        generate_fake_secret(1_000, UPPER, 18, "zk_live_"),
        generate_fake_secret(1_001, HEX, 18),
    ]
    non_secrets = [
        "internationalization",
        "ANTIDISESTABLISHMENT",
        "docs/getting-started/index",
        "bakelimonurasetivozu",
    ]
    texts = [
        f"ñ {word}. {generate_text(seed, 3_000)}"
        for seed, word in enumerate([*unseen, f"token={unseen[0]}", *non_secrets])
    ]
    docs = documents(spark, texts)
    actual = collect_by_doc_id(
        find_secrets(
            docs,
            learn_formats(
                make_dataframe(spark, examples, "kind string, value string"), docs
            ),
        ),
        "secrets",
    )
    assert [[secret[:4] for secret in secrets] for secrets in actual] == [
        [("inferred", 2, 28, "vendor")],
        [("inferred", 2, 20, "short hex")],
        [("assign", 2, 35, "vendor")],
        *[[]] * 4,
    ]


def test_scores_credentials_as_short_as_training_examples(spark):
    examples = [
        f"password={generate_fake_secret(seed, string.digits, 4 + seed % 10, 'ZK')}"
        for seed in range(200)
    ]
    unseen = [
        generate_fake_secret(1_000, string.digits, length - 2, "ZK")
        for length in (6, 10, 15)
    ]
    docs = documents(
        spark,
        [f"{word} {generate_text(seed, 10_000)}" for seed, word in enumerate(unseen)],
    )
    formats = learn_formats(extract_credentials(documents(spark, examples)), docs)
    assert [
        [secret[:4] for secret in secrets]
        for secrets in collect_by_doc_id(find_secrets(docs, formats), "secrets")
    ] == [
        [("inferred", 0, 6, "assign")],
        [("inferred", 0, 10, "assign")],
        [("inferred", 0, 15, "assign")],
    ]


def test_detects_dotted_padded_and_long_formats_and_logs_skipped_kind(spark, caplog):
    generators = {
        "dotted": lambda seed: ".".join(
            [
                "zq",
                generate_fake_secret(seed, ALPHANUMERIC, 9),
                generate_fake_secret(seed + 5_000, ALPHANUMERIC, 12),
            ]
        ),
        "padded": lambda seed: generate_fake_secret(seed, ALPHANUMERIC, 30, "$7$")
        + "==",
        "long": lambda seed: generate_fake_secret(seed, UPPER, 400, "LONGKEY"),
    }
    examples = [
        (kind, generate(seed))
        for kind, generate in generators.items()
        for seed in range(300)
    ] + [("giant", "x" * 300_000)]
    unseen = [
        (kind, generate(seed))
        for kind, generate in generators.items()
        for seed in range(1_000, 1_020)
    ]
    docs = documents(
        spark,
        [
            f"Año... id={key}. {generate_text(seed, 500)}"
            for seed, (_, key) in enumerate(unseen)
        ],
    )
    actual = collect_by_doc_id(
        find_secrets(
            docs,
            learn_formats(make_dataframe(spark, examples, CREDENTIAL_SCHEMA), docs),
        ),
        "secrets",
    )
    expected = [[("inferred", 10, 10 + len(key), kind)] for kind, key in unseen]
    assert [[secret[:4] for secret in secrets] for secrets in actual] == expected
    assert "No format is learnt for 'giant'" in caplog.text


def test_inferred_spans_match_per_token_reference_scoring(spark):
    def score_token(automaton, token):
        state, total = 0, 0.0
        for symbol in (*token.encode(), END_SYMBOL):
            state, total = (
                automaton.targets[state, symbol],
                total + automaton.costs[state, symbol],
            )
        return total

    rng = Random(3)
    examples = [
        (
            "key",
            f"{'#' * (n % 2)}K{generate_fake_secret(n, HEX, n % 9)}.{n % 7}{'=' * (n % 3)}",
        )
        for n in range(900)
    ]
    fragments = [
        *"#.= \nñ\N{GLOWING STAR}",
        "K",
        "K",
        "3",
        "f0",
        ".5",
        " the ",
        "z" * 70_000,
    ]
    texts = [
        "".join(rng.choices(fragments, [*[500] * 13, 1], k=rng.randrange(60)))
        for _ in range(600)
    ]
    formats = learn_formats(
        make_dataframe(spark, examples, CREDENTIAL_SCHEMA),
        documents(spark, [generate_text(0, 5_000)]),
    )
    expected = [
        [
            ("inferred", *token.span(), "key", pytest.approx(log_odds))
            for token in re.finditer(r"#*[0-9A-Za-z]+(\.+[0-9A-Za-z]+)*=*", text)
            if (
                log_odds := score_token(formats.automata["key"], token[0])
                - score_token(formats.ordinary, token[0])
            )
            >= 12
        ]
        for text in texts
    ]
    assert (
        collect_by_doc_id(find_secrets(documents(spark, texts), formats), "secrets")
        == expected
    )
    assert (
        sum(map(len, expected)) > 100
        and min(end - start for spans in expected for _, start, end, *_ in spans) < 4
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, no_docs, monkeypatch
):
    monkeypatch.setattr(secret_scan, "infer_automaton", list)
    examples_df = make_dataframe(
        spark,
        [
            (f"{n % 2}", generate_fake_secret(n, HEX, 10 + n % 2 * 90))
            for n in range(2_000)
        ],
        CREDENTIAL_SCHEMA,
    )
    single_partition, multi_partition = (
        learn_formats(
            examples_df.repartition(n_partitions),
            no_docs,
            examples_per_kind=50,
            bytes_per_kind=2_000,
        ).automata
        for n_partitions in (1, 7)
    )
    assert single_partition == multi_partition and [
        len(values) for values in single_partition.values()
    ] == [50, 20]


def test_edge_case_rows_without_credentials(odd_docs, no_docs):
    formats = learn_formats(extract_credentials(odd_docs), odd_docs)
    assert not any(
        secrets
        for (secrets,) in check_and_collect_by_text(
            find_secrets(odd_docs, formats), "secrets"
        ).values()
    )
    assert (
        find_secrets(
            no_docs, learn_formats(extract_credentials(no_docs), no_docs)
        ).collect()
        == []
    )
