"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from lastleg.llm import privacy
from lastleg.llm.privacy import sanitise
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import get_query_plan, rows_shuffled, settings


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    checksum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
]


def reference_entities(text):
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, is_valid) in enumerate(PII_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_entity_spans_match_regex_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1",
        "0255.",
        "256.",
        "9.",
        "4111 1111",
        "0000",
        "+",
        "+1",
    ]
    fragments += ["(", ")", " ", "-", "🛵", "\n", "x@y.z"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(400)),
    ]
    result_df = sanitise(documents(spark, texts))
    seen_kinds = set()
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        assert [
            span[:4] for span in row.spans if span.kind != "term"
        ] == reference_entities(text)
        seen_kinds |= {span.kind for span in row.spans}
    assert seen_kinds >= {kind for kind, *_ in PII_RULES}
    assert not re.search("Python|Pandas|MapInArrow", get_query_plan(result_df))


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 300_000, "a" * 300_000, "a@" + "b." * 100_000 + "c", "1 " * 100_000]
    actual = collect_sorted_by_id(sanitise(documents(spark, texts)))
    assert [row.text for row in actual] == [texts[0], texts[1], "[email]", texts[3]]


def test_quasi_identifier_is_generalised_if_safe_otherwise_redacted(spark):
    private_texts = [
        f"{verb} Zyx Miller in 560034 at zm@example.org"
        for verb in ("ask", "call", "see")
    ]
    public_texts = [
        f"ask, call or see Milton in 5600{n:02d} at noon" for n in range(20)
    ]
    texts = [*private_texts, *public_texts, "ask Quill at once@example.org"]
    actual = [
        row.text for row in collect_sorted_by_id(sanitise(documents(spark, texts)))
    ]
    assert actual[0] == "ask [removed] mil* in 560* at [email]"
    assert actual[3:] == [*public_texts, "ask [removed] at [email]"]


def test_entity_in_single_text_redacts_nearby_but_not_distant_rare_terms(spark):
    filler = "and so on and on"
    cases = {
        f"Xebec {filler} a@example.org is Quill": f"Xebec {filler} [email] is [removed]",
        f"10.0.0.1 and so on and Vrok {filler} Vrok": (
            f"[ip] and so on and [removed] {filler} [removed]"
        ),
        f"wyrm@example.org {filler} is Wyrm": f"[email] {filler} is [removed]",
        "Jorn is b@example.org": "[removed] is [email]",
        "so is b@example.org": "so is [email]",
    }
    duplicate_texts = [f"Zyx is c@example.org {filler} Umbel"] * 2000
    public_texts = [f"{filler} it is"] * 3000
    actual = [
        row.text
        for row in collect_sorted_by_id(
            sanitise(documents(spark, [*cases, *duplicate_texts, *public_texts]))
        )
    ]
    assert actual == [
        *cases.values(),
        *[f"[removed] is [email] {filler} Umbel"] * 2000,
        *public_texts,
    ]


def test_common_terms_are_not_paired_with_entities_in_address_lists(spark, monkeypatch):
    rng = random.Random(3)
    pair_dfs = []
    original_paired = privacy._paired
    monkeypatch.setattr(
        privacy,
        "_paired",
        lambda *args: pair_dfs.append(original_paired(*args)) or pair_dfs[0],
    )
    body = generate_text(rng, 500)
    addresses = [f"10.0.0.{n}" for n in range(200)]
    private_texts = [
        " ; ".join([body, "Zyx", *rng.sample(addresses, 150)]) for _ in range(8)
    ]
    public_texts = [
        f"{body} ; {' ; '.join(map(str, range(200)))} ; page{n}" for n in range(40)
    ]
    actual = collect_sorted_by_id(
        sanitise(documents(spark, [*private_texts, *public_texts]))
    )
    assert all(row.text.startswith(f"{body} ; [removed] ; [ip]") for row in actual[:8])
    assert {row.form for row in pair_dfs[0].collect()} == {"zyx", "zy*"}


@pytest.mark.parametrize(
    "share, block_entities", [(0.9, privacy.BLOCK_ENTITIES), (0.45, 1)]
)
def test_replaced_terms_match_reference_disclosure_rule(
    spark, monkeypatch, share, block_entities
):
    monkeypatch.setattr(privacy, "BLOCK_ENTITIES", block_entities)
    rng = random.Random(2)
    ips_per_doc = [
        rng.sample([f"10.0.0.{n}" for n in range(9)], rng.choice([0, 0, 1, 2]))
        for _ in range(70)
    ]
    bodies = [
        generate_text(rng, 40)
        + "".join(f" friend{'abcdefghi'[int(ip[-1])]}" for ip in ips)
        for ips in ips_per_doc
    ]
    rows = list(zip(bodies, ips_per_doc)) + list(zip(bodies, ips_per_doc))[:10]
    texts = [" ; ".join([body, *ips]) for body, ips in rows]

    def is_quasi_identifier(term, ip):
        term_occurrences = [ips for body, ips in rows if term in body.split()]
        cooccurrences = [
            body for body, ips in rows if term in body.split() and ip in ips
        ]
        information_content = math.log(len(rows) / sum(ip in ips for _, ips in rows))
        pmi = information_content + math.log(len(cooccurrences) / len(term_occurrences))
        is_nearby = any(
            term in body.split()[ips.index(ip) - 5 :] for body, ips in rows if ip in ips
        )
        return (
            len(set(cooccurrences)) >= 2 or is_nearby
        ) and pmi >= share * information_content

    actual = collect_sorted_by_id(
        sanitise(documents(spark, texts), max_disclosure=share)
    )
    replaced_terms = [
        {text[span.start : span.end] for span in row.spans if span.kind == "term"}
        for text, row in zip(texts, actual)
    ]
    expected = [
        {t for t in body.split() if any(is_quasi_identifier(t, ip) for ip in ips)}
        for body, ips in rows
    ]
    assert replaced_terms == expected and any(expected)


def test_term_replacement_does_not_shuffle_every_word(spark):
    filler, num_words = "and so on " * 2000, 6000
    contact_list = " ".join(f"Q{n:02d}x is p{n}@example.org" for n in range(21))
    texts = [f"{filler}{contact_list}", *["and so on it is"] * 30]
    auto_broadcast_disabled = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    with auto_broadcast_disabled, rows_shuffled(spark) as shuffle_counts:
        actual = collect_sorted_by_id(sanitise(documents(spark, texts)))
    assert actual[0].text == filler + " ".join(["[removed] is [email]"] * 21)
    assert 0 < max(shuffle_counts) < num_words / 4
