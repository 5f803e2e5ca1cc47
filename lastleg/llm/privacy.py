"""Mask PII, and the terms that could disclose it, using only Spark SQL.

Regexes detect the protected entities: email and IP addresses, card numbers and phone numbers.
Masking an entity is not enough if a nearby name co-occurs almost exclusively with it. Following
Sánchez and Batet, "C-sanitized" (2016), an entity `e` has information content -log P(e), of which a
term `t` discloses log(P(e | t) / P(e)). Both probabilities are estimated over all documents. A term
that reaches the disclosure threshold is generalised, or redacted if its general form does too.

By this measure, every rare word in a text discloses any entity unique to that text. A term and an
entity must therefore also co-occur in several texts, or appear close together in one.

A term's own counts give an upper bound on its disclosure, which prunes nearly all terms before they
are paired with entities. The rest are joined to their text's entities in bounded-size blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.spans import (
    SPANS_SCHEMA,
    Detector,
    add_uncovered,
    detect,
    detect_all,
    let,
    empty_spans,
    replace_spans,
)
from lastleg.operators.joins import join_null_safe, lookup, prefilter_by_keys
from lastleg.operators.lineage import written


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


# The lookbehinds and possessive quantifiers don't affect the matches. They stop Java from retrying
# a long run at every character, and from consuming stack space for each repetition of a group.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
ENTITY_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_extract_digits(m)).between(9, 15),
    ),
)
TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")
REDACTION_MARKER = "[removed]"
BLOCK_ENTITIES = 128

# Prevents rounding errors from pruning a term that is exactly at the threshold.
_EPSILON = 1e-9


def leading_characters(term: Column) -> Column:
    """Generalise to a prefix, as for postal codes or years: `560034` -> `560*`, `1984` -> `198*`."""
    return F.concat(F.left(term, F.least(F.length(term) - 1, F.lit(3))), F.lit("*"))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_texts: int = 2,
    generalise: Callable[[Column], Column] = leading_characters,
    window: int = 5,
) -> DataFrame:
    """Return `doc_id`, the replaced `spans` and the sanitised `text` for each row.

    Entities are masked with their kind, such as `[email]`. A term is replaced if it discloses at
    least the fraction `max_disclosure` of the information content of an entity in the same text.
    If the two share at least `min_texts` distinct texts, they co-occur at any distance. If they
    share fewer, even one, they co-occur only where the term is part of the entity or within
    `window` tokens (terms or entities) of it. All occurrences of the term in an affected text are
    replaced, and texts without entities are never changed. `generalise` maps a lowercased term to
    a broader one, or to null if there is none. Each span's `value` holds its replacement.

    Null or empty texts have no spans and are returned unchanged. Texts are never truncated. Spans
    with the same start follow the order of `ENTITY_DETECTORS`. IDs are passed through and may be
    null or duplicated. Duplicate texts all count towards the probabilities, but only once towards
    `min_texts`. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("the disclosure is a share, above 0 and at most 1")
    if window < 0:
        raise ValueError("the window can't be negative")
    texts = docs.select(
        "doc_id", "text", F.unhex(F.sha2("text", 256)).alias("text_key")
    )
    pii_texts = written(_detect_entities(texts))
    entity_stats = written(_compute_entity_stats(pii_texts, min_texts))
    mentions = written(_find_recurring_entities(pii_texts, entity_stats))
    texts_with_mentions = pii_texts.join(mentions, "text_key", "semi")

    def extract_forms(text: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(TERM_DETECTOR.pattern), 0)
        terms = F.transform(F.array_distinct(matches), lambda term: F.lower(term))
        return let(
            terms,
            lambda forms: F.array_union(
                forms, F.transform(forms, lambda t: generalise(t))
            ),
        )

    form = F.explode(extract_forms(F.col("text"))).alias("form")
    n_docs = docs.count()

    def excess_disclosure(n_entity: Column, n_both: Column) -> Column:
        """Return the disclosure above the threshold for a form found in `n_form` documents."""
        information_content = F.log(n_docs / n_entity)
        return (
            information_content
            + F.log(n_both / F.col("n_form"))
            - max_disclosure * information_content
        )

    uses = texts_with_mentions.join(
        _compute_entity_ranges(mentions), "text_key"
    ).select("text_key", "copies", "rarest", "commonest", "blocks", form)
    recurring_forms = written(_find_recurring_forms(uses, min_texts))
    nearby_forms = written(_find_nearby_forms(pii_texts, window, extract_forms))
    candidate_forms = recurring_forms.select("form").union(nearby_forms.select("form"))
    corpus_forms = prefilter_by_keys(docs.select(form), candidate_forms, ["form"])
    form_counts = written(
        corpus_forms.groupBy("form").agg(F.count("*").alias("n_form"))
    )
    is_disclosing = (F.col("n_entity") < n_docs) & (
        excess_disclosure(F.col("n_entity"), F.col("n_both")) >= 0
    )

    pairs = _paired(
        written(
            _find_disclosure_candidates(
                uses, recurring_forms.join(form_counts, "form"), excess_disclosure
            )
        ),
        mentions,
    )
    disclosing_pairs = (
        pairs.groupBy("entity", "n_entity", "form", "n_form")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .where((F.col("n_texts") >= min_texts) & is_disclosing)
    )
    unsafe_uses = (
        join_null_safe(pairs, disclosing_pairs, ["entity", "form"], "semi")
        .select("text_key", "form")
        .union(
            _find_disclosing_neighbours(
                nearby_forms, entity_stats, form_counts, is_disclosing
            )
        )
    )
    unsafe_forms = F.sort_array(F.collect_set("form")).alias("unsafe")
    unsafe_by_text = written(unsafe_uses.groupBy("text_key").agg(unsafe_forms))
    term_spans = _term_spans(F.col("text"), F.col("unsafe"), generalise)

    entity_spans = F.transform(
        "entities",
        lambda span: span.withField("value", F.format_string("[%s]", span["kind"])),
    )
    spans = add_uncovered(entity_spans, term_spans, TERM_DETECTOR.kind)
    replacements = pii_texts.join(unsafe_by_text, "text_key", "left").select(
        "text_key", spans.alias("spans")
    )
    annotated = lookup(texts, replacements, ["text_key"])
    annotated = annotated.withColumn("spans", F.coalesce("spans", empty_spans()))
    text = replace_spans(F.col("text"), F.col("spans"), lambda span: span["value"])
    return annotated.select("doc_id", "spans", text.alias("text"))


def _detect_entities(texts: DataFrame) -> DataFrame:
    """Return each distinct text that contains `entities`, with its row count in `copies`."""
    # Use explode rather than a row filter, which would make Spark evaluate the regexes twice.
    nonempty_spans = F.filter(
        F.array(detect_all(F.col("text"), ENTITY_DETECTORS)),
        lambda spans: F.size(spans) > 0,
    )
    return (
        texts.select("text_key", "text", F.explode(nonempty_spans).alias("entities"))
        .groupBy("text_key")
        .agg(
            *(F.first(name).alias(name) for name in ("text", "entities")), F.count("*")
        )
        .toDF("text_key", "text", "entities", "copies")
    )


def _name(span: Column) -> Column:
    """Return an entity's canonical name, ignoring case and number formatting."""
    is_number = span["kind"].isin("card", "phone")
    return F.when(is_number, _extract_digits(span["value"])).otherwise(
        F.lower(span["value"])
    )


def _extract_entity_names(pii_texts: DataFrame) -> DataFrame:
    return (
        pii_texts.select("text_key", "copies", F.explode("entities").alias("span"))
        .select("text_key", "copies", _name(F.col("span")).alias("name"))
        .distinct()
    )


def _compute_entity_stats(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return each entity `name` with its document frequency, `n_entity`.

    `entity` is a hash of the set of texts containing it, or null for fewer than `min_texts` texts.
    """
    text_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "text_key")).alias(salt) for salt in "ab"
    ]
    entity = F.when(F.count("*") >= min_texts, F.struct(*text_set_hashes)).alias(
        "entity"
    )
    return (
        _extract_entity_names(pii_texts)
        .groupBy("name")
        .agg(entity, F.sum("copies").alias("n_entity"))
    )


def _find_recurring_entities(
    pii_texts: DataFrame, entity_stats: DataFrame
) -> DataFrame:
    """Return `text_key`, `copies`, `entity` and `n_entity` for entities with a non-null hash.

    Entities that occur in exactly the same texts have identical statistics and are deduplicated.
    This avoids joining every address in a mirrored address directory to each of its terms.
    """
    recurring = join_null_safe(
        _extract_entity_names(pii_texts), entity_stats.dropna(), ["name"], "inner"
    )
    return recurring.drop("name").distinct()


def _find_nearby_forms(
    pii_texts: DataFrame, window: int, extract_forms: Callable[[Column], Column]
) -> DataFrame:
    """Return `text_key`, `copies` and each entity `name` paired with every `form` in its window."""

    def extract_contexts(tokens: Column) -> Column:
        def get_context(token: Column, index: Column) -> Column:
            indices = F.sequence(index - window, index + window)
            passage = F.array_join(
                F.transform(indices, lambda i: F.get(tokens, i)["value"]), " "
            )
            context = F.struct(_name(token).alias("name"), passage.alias("passage"))
            return F.when(token["kind"] != TERM_DETECTOR.kind, context)

        return F.filter(
            F.transform(tokens, get_context), lambda context: context.isNotNull()
        )

    terms = detect(F.col("text"), TERM_DETECTOR, len(ENTITY_DETECTORS))
    tokens = add_uncovered(F.col("entities"), terms, TERM_DETECTOR.kind)
    return (
        pii_texts.select("text_key", "copies", F.inline(let(tokens, extract_contexts)))
        .select(
            "text_key",
            "copies",
            "name",
            F.explode(extract_forms(F.col("passage"))).alias("form"),
        )
        .distinct()
    )


def _find_disclosing_neighbours(
    nearby_forms: DataFrame,
    entity_stats: DataFrame,
    form_counts: DataFrame,
    is_disclosing: Column,
) -> DataFrame:
    """Return `text_key` and each `form` that discloses a nearby entity."""
    pair_counts = nearby_forms.groupBy("name", "form").agg(
        F.sum("copies").alias("n_both")
    )
    disclosing_pairs = lookup(
        lookup(pair_counts, entity_stats, ["name"]), form_counts, ["form"]
    ).where(is_disclosing)
    return join_null_safe(
        nearby_forms, disclosing_pairs, ["name", "form"], "semi"
    ).select("text_key", "form")


def _compute_entity_ranges(mentions: DataFrame) -> DataFrame:
    """Return the min and max entity document frequency and the entity block count per text."""
    return mentions.groupBy("text_key").agg(
        F.min("n_entity").alias("rarest"),
        F.max("n_entity").alias("commonest"),
        F.ceil(F.count("*") / BLOCK_ENTITIES).alias("blocks"),
    )


def _find_recurring_forms(uses: DataFrame, min_texts: int) -> DataFrame:
    """Return each `form` used in at least `min_texts` texts and its document count, `n_exposed`."""
    n_exposed = F.when(F.count("*") >= min_texts, F.sum("copies")).alias("n_exposed")
    return uses.groupBy("form").agg(n_exposed).dropna()


def _find_disclosure_candidates(
    uses: DataFrame,
    form_stats: DataFrame,
    excess_disclosure: Callable[[Column, Column], Column],
) -> DataFrame:
    """Filter `uses` to forms that could disclose an entity, adding document frequency `n_form`.

    A form co-occurs with any one entity at most `n_exposed` times. Disclosure is highest for an
    entity found in exactly those documents, so the upper bound uses `n_exposed` clamped to the
    text's range of entity document frequencies.
    """
    n_entity = F.least(F.greatest("n_exposed", "rarest"), "commonest")
    return (
        join_null_safe(uses, form_stats, ["form"], "inner")
        .where(excess_disclosure(n_entity, F.least(n_entity, "n_exposed")) >= -_EPSILON)
        .select("text_key", "blocks", "form", "n_form")
    )


def _paired(suspects: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join each candidate form to every entity in the same text.

    The join key is salted by block to avoid skew from texts such as address directories.
    """
    join_keys = ["text_key", "block"]
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    salted_mentions = mentions.join(
        _compute_entity_ranges(mentions), "text_key"
    ).select(*mentions.columns, F.pmod(F.xxhash64("entity"), "blocks").alias("block"))
    return (
        suspects.withColumn("block", blocks)
        .repartition(*join_keys)
        .join(salted_mentions, join_keys)
    )


def _term_spans(
    text: Column, unsafe_forms: Column, generalise: Callable[[Column], Column]
) -> Column:
    """Return the spans of terms in `unsafe_forms`, each with its replacement as `value`.

    The sorted forms are joined to their text, so its terms don't need to be exploded and shuffled.
    """

    def with_replacement(span: Column) -> Column:
        generalised = generalise(F.lower(span["value"]))
        safe_form = F.when(
            ~_sorted_array_contains(generalised, unsafe_forms), generalised
        )
        return span.withField("value", F.coalesce(safe_form, F.lit(REDACTION_MARKER)))

    terms = detect(text, TERM_DETECTOR, len(ENTITY_DETECTORS))
    unsafe_spans = F.filter(
        terms, lambda span: _sorted_array_contains(F.lower(span["value"]), unsafe_forms)
    )
    spans = F.transform(unsafe_spans, with_replacement).cast(SPANS_SCHEMA)
    return F.when(unsafe_forms.isNotNull(), spans).otherwise(empty_spans())


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership using binary search.

    A linear scan is too slow for address directories, where nearly every term is an unsafe form.
    """

    def binary_search(target: Column) -> Column:
        def step(index: Column, level: Column) -> Column:
            next_index = index + F.pow(2, level).cast("int")
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        levels = F.sequence(F.floor(F.log2(F.size(sorted_array) + 1)), F.lit(0))
        return F.get(sorted_array, F.aggregate(levels, F.lit(0), step)).eqNullSafe(
            target
        )

    return let(value, binary_search)
