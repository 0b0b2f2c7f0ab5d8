"""Tests for URL rule matching and block propagation across aliases. All pages and URLs are synthetic."""

from pathlib import Path
from random import Random
from urllib.parse import urljoin

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm.corpus import write_tables
from tests.support.compare import assert_same_rows
from tests.support.sheets import make_dataframe
from vouchbook.llm import queries
from vouchbook.llm.star_components import find_connected_components
from vouchbook.llm.url_filter import filter_urls, match_url_rules, create_rule_table
from vouchbook.llm.urls import normalize_url, extract_alias_urls, resolve_url

PAGE_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_URLS = [
    None,
    "",
    "no mark",
    "://",
    "http://",
    "http://x.net",
    "http://NET/",
    "http://planet/",
    "HTTP://A.Example.NET/en/X",
    "http://example.net/EN/",
    "http://example.net:81/en/",
    "http://example.com?/de/",
    "http://example.com/de/#a?b",
    "x?u=http://É.org/fr/://y",
    "http://a.org/fr",
    "http://.net/\nline",
    "http://" + "a." * 5_000 + "net/" + "b" * 9_000,
]


def make_canonical_link_html(url):
    return f'<head><link href="{url}" rel="canonical"></head>'


def refresh(url):
    return f'<META HTTP-EQUIV=Refresh CONTENT="0; URL={url}">'


def test_url_verdicts_match_reference_sql(spark, test_data, tmp_path):
    edge_case_df = make_dataframe(
        spark,
        [(-1 - n, url, None) for n, url in enumerate(EDGE_CASE_URLS * 2)],
        PAGE_SCHEMA,
    )
    data_dir = write_tables(
        tmp_path,
        pages=spark.read.parquet(str(test_data / "sf0.01/pages.parquet")).union(
            edge_case_df
        ),
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(
            Path(queries.__file__).with_name("url_rule_matches.sql").read_text()
        ).fetchall()
    # No rule matches an empty path, but the same URL with a trailing slash is blocked.
    verdicts = [
        (*row[:4], row[4] or ("block" if row[1] == "x.net" else "allow"))
        for row in expected
    ]
    assert_same_rows(
        queries.url_verdicts(spark, data_dir).drop("alias_group", "blocked_by"),
        verdicts,
    )


@pytest.mark.parametrize("covers", [False, True])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, monkeypatch, covers
):
    cases = [
        (
            "http://short.test/1",
            refresh("http://hop.test/2"),
            "http://bad.test/uncrawled",
        ),
        (
            "https://HOP.test:443/2?utm_source=x#top",
            make_canonical_link_html("//bad.test/uncrawled"),
            "http://bad.test/uncrawled",
        ),
        ("http://moved.test/old", None, "http://bad.test/landing"),
        (
            "http://good.test/a",
            make_canonical_link_html("http://bad.test/shared"),
            None,
        ),
        (
            "http://mirror.test/a",
            make_canonical_link_html("http://good.test/a"),
            None if covers else "http://bad.test/shared",
        ),
        ("http://loop.test/a", refresh("b"), None),
        ("http://loop.test/b", refresh("./x/../a"), None),
        (
            "http://quoting.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/')} --><a href='http://bad.test/'>",
            None,
        ),
        (None, make_canonical_link_html("http://bad.test/"), None),
        (
            "http://long.test/",
            "<p>words</p>" * 50_000 + refresh("http://bad.test/end"),
            "http://bad.test/end",
        ),
    ] * 2
    pages_df = make_dataframe(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)], PAGE_SCHEMA
    )
    passthrough_columns = ["address", "action", "component", "_decision0", "a.b"]
    pages_df = pages_df.withColumns(
        dict.fromkeys([*passthrough_columns, "Verdict", "host"], F.lit("mine"))
    )
    redirects = [
        ("http://moved.test/old", "/new"),
        ("http://moved.test/new", "http://bad.test/landing"),
        (None, None),
    ]
    rules_df = create_rule_table(spark, block=["bad.test"], allow=["good.test/"])

    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (written_dfs.append(self._df), original_write(self, path)),
    )
    result_df = filter_urls(
        pages_df,
        rules_df,
        make_dataframe(spark, redirects, "url string, location string"),
        allow_covers_aliases=covers,
    )
    expected = [
        (
            url,
            "block" if blocked_by else "allow",
            blocked_by,
            *["mine"] * len(passthrough_columns),
        )
        for url, _, blocked_by in cases
    ]
    assert_same_rows(
        result_df.select(
            "url",
            "verdict",
            "blocked_by",
            *(f"`{name}`" for name in passthrough_columns),
        ),
        expected,
    )
    for plan in (
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (*written_dfs, result_df)
    ):
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
        )


def test_longest_matching_rule_takes_precedence(spark):
    rng = Random(1)

    def random_host_and_path():
        return ".".join(rng.choices("ab", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("x/", k=4)
        )

    urls = {random_host_and_path() for _ in range(200)}
    rules = [
        (h, p[: rng.randint(2, 5)], rng.choice(["allow", "block"]))
        for h, p in sorted(urls)[::3]
    ]
    expected = []
    for host, path in urls:
        matches = [
            (-len(h + p), a, h + p)
            for h, p, a in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected += [
            (f"http://{host}{path}", rule, action)
            for _, action, rule in sorted(matches)[:1]
        ]
    rule_rows = [(host.upper() + path, action) for host, path, action in rules] + [
        (None, "block"),
        ("", "block"),
    ]
    urls_df = make_dataframe(
        spark, [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    assert_same_rows(
        match_url_rules(
            urls_df, make_dataframe(spark, rule_rows, "rule string, action string")
        ),
        expected,
    )
    with pytest.raises(ValueError, match="action"):
        match_url_rules(
            urls_df,
            make_dataframe(spark, [("a/", "deny")], "rule string, action string"),
        )


def test_url_resolution_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/",
        "?y",
        "g?y",
        "#s",
        "",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/./h/../i",
    ]
    bases = ["http://a/b/c/d?q", "http://a/"]
    rows = [
        (reference, base, urljoin(base, reference).partition("#")[0])
        for reference in references
        for base in bases
    ]
    df = make_dataframe(spark, rows, "reference string, base string, expected string")
    assert_same_rows(
        df.withColumn(
            "expected", normalize_url(resolve_url(F.col("reference"), F.col("base")))
        ),
        rows,
    )


def test_extracts_alias_urls_with_any_attribute_quoting(spark):
    cases = {
        "<link rel='alternate canonical' href=' /a?x=1&amp;y=2 '>": [
            "http://h/a?x=1&y=2"
        ],
        '<base href="/dir/"><link rel=canonical href=b><link rel=canonical href=c>': [
            "http://h/dir/b"
        ],
        """<meta content="5;url='/d'" http-equiv="refresh"/>"""
        + make_canonical_link_html("e"): ["http://h/e", "http://h/d"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="canonical">': [],
        f"<script>x = '{make_canonical_link_html('f')}'</script><link " * 1_000: [],
    }
    df = make_dataframe(spark, [(html,) for html in cases], "html string")
    assert_same_rows(
        df.select("html", extract_alias_urls(F.col("html"), F.lit("http://h/p"))),
        cases.items(),
    )


def test_connected_components_match_reference_implementation(spark):
    rng = Random(2)
    chain = rng.sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((700, n) for n in range(500, 900)),
        (1000, 1000),
        (1001, None),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    components = {}
    for a, b in (edge for edge in edges if None not in edge and edge[0] != edge[1]):
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    assert_same_rows(
        find_connected_components(make_dataframe(spark, edges, "a int, b int")),
        [(n, min(members)) for n, members in components.items()],
    )


def test_converged_components_are_excluded_from_later_iterations(spark, monkeypatch):
    pairs = [(n, n + 1) for n in range(1_000, 2_000, 2)]
    chain = [(n, n + 1) for n in range(15)]
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer, path):
        original_write(writer, path)
        row_counts.append(len(pq.read_table(path)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    components_df = find_connected_components(
        make_dataframe(spark, pairs + chain, "a int, b int")
    )
    assert_same_rows(
        components_df,
        [(n, n - n % 2) for n in range(1_000, 2_000)] + [(n, 0) for n in range(16)],
    )
    assert len(row_counts) > 8 and max(row_counts[3:]) <= 2 * len(chain)


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        filter_urls(
            make_dataframe(spark, [], PAGE_SCHEMA),
            create_rule_table(spark, block=["net/"]),
        ).collect()
        == []
    )
    assert (
        filter_urls(
            make_dataframe(spark, [("http://a.net/",)], "url string"),
            create_rule_table(spark),
        )
        .first()
        .verdict
        == "allow"
    )
