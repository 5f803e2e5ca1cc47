"""Tests for URL rules, checked against a brute-force match of every URL with every rule."""

import random

import duckdb
import pyarrow as pa
import pytest
from xxhash import xxh64

from lastleg.llm.jobs import url_filter
from lastleg.llm.urls import MAX_INDEX_BYTES, DigestIndex, apply_url_rules
from lastleg.specs import load_specification
from tests.llm.support import PAGES
from tests.support import assert_same_rows, make_df, get_sample_data_dir

RULES = "host string, path string, verdict string"


@pytest.mark.parametrize(
    "max_index_bytes", [MAX_INDEX_BYTES, 0], ids=["mapped", "joined"]
)
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    rng = random.Random(1)

    def generate_address():
        host = ".".join(rng.choices(["a", "b", "ab", "é", "c"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/🛵", k=rng.randint(0, 4)))]
        )

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(80)]
    addresses = [generate_address() for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("review", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (i, f"https://{host}{path}?q=/x", None)
        for i, (host, path) in enumerate(addresses)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
    ]
    rules_df = make_df(spark, rules + invalid_rules, RULES)
    result_df = apply_url_rules(
        make_df(spark, pages, PAGES), rules_df, "review", max_index_bytes
    )
    assert_same_rows(result_df, expected)


def test_parses_host_and_path_from_edge_case_urls(spark):
    expected = {
        None: ("", "", None),
        "a.net/x": ("", "", None),
        "HTTP://WWW.Ä.NET/EN/?u=http://b.org/": ("www.Ä.net", "/EN/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net#/x": ("a.net", "", None),
        "http://planet/": ("planet", "/", None),
        "://net/a\nb": ("net", "/a\nb", "net/"),
        "x://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/"),
    }
    pages_df = make_df(spark, [(None, url, None) for url in expected], PAGES)
    result_df = apply_url_rules(
        pages_df, make_df(spark, [("NET", "/", "block")], RULES)
    )
    assert_same_rows(result_df.select("host", "path", "rule"), expected.values())
    unmatched_df = apply_url_rules(pages_df, make_df(spark, [], RULES))
    assert {(row.rule, row.verdict) for row in unmatched_df.collect()} == {
        (None, "allow")
    }


def test_digest_collision_is_not_a_match(tmp_path):
    def digest(text):
        return int.from_bytes(xxh64(text, 42).digest(), "big", signed=True)

    # Use wrong digests to force collisions: two with an existing key and one with a missing key.
    entries = [
        (digest("a/"), "b/", 2),
        (digest("a/"), "a/", 4),
        (digest("a/"), "c/", 2),
    ]
    entries = sorted([*entries, (digest("d/"), "e/", 4)], key=lambda entry: entry[0])
    table = pa.table(list(map(list, zip(*entries))), names=["digest", "entry", "flags"])
    (tmp_path / "index").write_bytes(DigestIndex.encode(table))
    assert DigestIndex(str(tmp_path / "index")).flags(["a/", "d/", "f/"]).tolist() == [
        4,
        0,
        0,
    ]


def test_url_filter_matches_sql_specification(spark):
    data_dir = get_sample_data_dir("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(load_specification("url_filter"))
    result_df = url_filter(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
