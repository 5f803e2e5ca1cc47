"""Generate synthetic labelled samples for the secret scan when no real keys are available.

Negative samples are corpus and programming words joined using common identifier conventions.
Positive samples are hash digests encoded in the alphabets that keys typically use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.secrets import TOKEN_CHARACTER
from lastleg.llm.spans import let

# Words that are common in code identifiers, configuration and URLs.
_CODE_WORDS = """
    abstract access account adapter address application archive array async attribute
    authentication background backup balance block buffer builder button cache callback change check
    class client column command component configuration connection context controller copy count
    create customer database debug default delete description development display document download
    element encoding engine environment error event exception execute export factory field file
    filter folder format framework function get global group handler header helper http image
    implementation index information initialize input instance interface international item java job
    json key layout length library link list listener load local manager map maximum memory message
    method model module name network next number object option output package page parameter parse
    path policy process product project property provider proxy public query queue read request
    resource response result review row schema search security server service session set size
    source stack state storage stream string support system table task template test thread time
    type update user utility validation value version view warning window work write
""".split()
_WORD = f"(?<!{TOKEN_CHARACTER})[A-Za-z][a-z]{{1,23}}(?!{TOKEN_CHARACTER})"
_PHRASES_PER_DOCUMENT = 10


def build_labelled_samples(docs: DataFrame, max_phrases: int = 20_000) -> DataFrame:
    """Return `sample` and `is_random`: one identifier and one random key per three-word phrase.

    Up to `max_phrases` phrases come from a hash-based sample of the whole corpus, and half as many
    from the programming vocabulary, so there are samples even if no document has any text.
    """
    sample_key = F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1)))
    phrases = let(F.regexp_extract_all("text", F.lit(_WORD), 0), _split_into_triples)
    corpus_phrases = (
        docs.where(sample_key < max_phrases / _PHRASES_PER_DOCUMENT)
        .select(F.explode(phrases).alias("words"))
        .distinct()
        .sort(F.xxhash64("words"))
        .limit(max_phrases)
    )
    word_cols = [
        _pick(F.lit(_CODE_WORDS), F.xxhash64("id", F.lit(pos))) for pos in range(3)
    ]
    code_phrases = docs.sparkSession.range(max_phrases // 2).select(
        F.array(*word_cols).alias("words")
    )
    phrase = F.col("phrase")
    samples = F.stack(
        F.lit(2),
        _to_identifier(phrase),
        F.lit(False),
        _to_random_key(phrase),
        F.lit(True),
    )
    return (
        corpus_phrases.union(code_phrases)
        .select(F.lower(F.array_join("words", " ")).alias("phrase"))
        .select(samples.alias("sample", "is_random"))
    )


def _split_into_triples(words: Column) -> Column:
    starts = F.when(
        F.size(words) > 2, F.sequence(F.lit(1), F.size(words) - 2, F.lit(3))
    )
    return F.transform(starts, lambda start: F.slice(words, start, 3))


def _pick(choices: Column, hash_value: Column) -> Column:
    return F.get(choices, F.pmod(hash_value, F.size(choices)).cast("int"))


def _to_identifier(phrase: Column) -> Column:
    def salted_hash(salt: str) -> Column:
        return F.xxhash64(phrase, F.lit(salt))

    cased = _pick(
        F.array(phrase, phrase, F.initcap(phrase), F.upper(phrase)), salted_hash("case")
    )
    numbers = [
        F.pmod(salted_hash("number"), F.lit(100)),
        1980 + F.pmod(salted_hash("year"), F.lit(50)),
    ]
    suffix = _pick(F.array(*numbers, *[F.lit(None)] * 6), salted_hash("suffix"))
    separator = _pick(F.lit(["", "", "", "_", "_", "-", "/"]), salted_hash("joint"))
    return F.replace(F.concat_ws(" ", cased, suffix), F.lit(" "), separator)


def _to_random_key(phrase: Column) -> Column:
    digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    letters = F.regexp_replace(base62, "[0-9]", "")
    encodings = [digest, F.upper(digest), base64, F.translate(base64, "+/", "-_")]
    encodings += [base62, F.upper(base62), F.lower(base62), letters, F.lower(letters)]
    return F.left(_pick(F.array(*encodings), F.xxhash64(phrase)), F.lit(32))
