from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_query_matches_its_sql,
    collect_by_doc_id,
    documents,
    generate_text,
    check_and_collect_by_text,
)
from vouchbook.llm.quality_rules import apply_quality_rules, with_text_metrics

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "n_lines_removed",
    "n_words_removed",
    "base_failed",
    "depleted",
    "kept",
)
EIGHT_WORDS = "a b c d e f g h"


def make_numeric_text(start, count):
    return " ".join(map(str, range(start, start + count)))


def test_query_matches_its_sql(spark, corpus_dir):
    assert_query_matches_its_sql(spark, "quality_verdicts", corpus_dir)


def test_text_metrics_match_hand_computed_values(spark):
    cases = {
        "a #b\n \n \na #b\na #b \n<\N{GLOWING STAR}>": (7, 12, 5, 1, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
        f"{EIGHT_WORDS} x {EIGHT_WORDS} y": (18, 18, 0, 0, 16),
        f"{EIGHT_WORDS} i\n{EIGHT_WORDS}\ti {EIGHT_WORDS.upper()}": (26, 26, 0, 0, 18),
        "ab c d e f g h i a bc d e f g h i": (16, 18, 0, 0, 0),
    }
    metrics_df = with_text_metrics(documents(spark, cases)).select(
        "text", *METRIC_COLUMNS
    )
    assert {text: tuple(counts) for text, *counts in metrics_df.collect()} == cases


def test_thresholds_are_inclusive(spark):
    repeated_text = f"{make_numeric_text(0, 9)} x {make_numeric_text(0, 9)}"
    texts = [
        make_numeric_text(0, 19),
        make_numeric_text(0, 20),
        f"{repeated_text} {make_numeric_text(10, 40)}",
        f"{repeated_text} {make_numeric_text(10, 41)}",
    ]
    assert collect_by_doc_id(apply_quality_rules(documents(spark, texts)), "kept") == [
        False,
        True,
        False,
        True,
    ]


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(spark):
    boilerplate = make_numeric_text(100, 35)
    boilerplate_variants = [
        "  " + boilerplate.replace(" ", "\t") + "\r",
        boilerplate,
        boilerplate,
        boilerplate,
        boilerplate,
    ]
    bodies = [
        generate_text(seed, size) for seed, size in enumerate([40, 40, 40, 15, 14])
    ]
    first_host = [
        f"{line}\n{text}"
        for line, text in zip(boilerplate_variants, bodies, strict=True)
    ]
    second_host = [*first_host[:4], first_host[3]]
    texts = [
        text for pair in zip(first_host, second_host, strict=True) for text in pair
    ]
    rows = sorted(apply_quality_rules(documents(spark, texts, sites=2)).collect())
    assert [(row.text, row.kept) for row in rows[::2]] == list(
        zip(bodies, [True] * 4 + [False], strict=True)
    )
    assert [(row.text, row.kept) for row in rows[1::2]] == [
        (text, True) for text in second_host
    ]


def test_template_gets_same_verdict_on_small_and_large_hosts(spark):
    templated_texts = [
        f"{make_numeric_text(100, 35)}\n{generate_text(seed, 5)}" for seed in range(5)
    ]
    for n_other_docs in (10, 3_000):
        verdicts_df = apply_quality_rules(
            documents(
                spark, [*templated_texts, *(f"page {n}" for n in range(n_other_docs))]
            )
        )
        assert (
            verdicts_df.where("doc_id < 5").select(*VERDICT_COLUMNS).collect()
            == [(1, 35, False, True, False)] * 5
        )


def test_removes_only_lines_exceeding_max_line_share(spark):
    texts = [
        f"{'rare' if seed < 5 else 'common'}\n{generate_text(seed, 30)}"
        for seed in range(20)
    ]
    verdicts_df = apply_quality_rules(documents(spark, texts), max_line_share=0.25)
    assert collect_by_doc_id(verdicts_df, "n_lines_removed") == [0] * 5 + [1] * 15


def test_handles_edge_case_rows_without_python_udfs(odd_docs, no_docs, capsys):
    verdicts_df = apply_quality_rules(odd_docs)
    actual = check_and_collect_by_text(verdicts_df, *METRIC_COLUMNS, *VERDICT_COLUMNS)
    assert (
        actual[None]
        == actual[""]
        == actual[EDGE_CASE_TEXTS[2]]
        == (0, 0, 0, 0, 0, 0, 0, True, False, False)
    )
    assert actual[EDGE_CASE_TEXTS[-1]][0] == 25_000 and actual[EDGE_CASE_TEXTS[-1]][-1]
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    assert apply_quality_rules(no_docs).collect() == []
