"""Detect keys and passwords with regexes and two character-level Markov models in pure Spark SQL.

One first-order model is fitted on random strings and the other on ordinary identifiers. A long
token is flagged as a secret if it is far more likely under the first, which catches key formats
that no regex covers. The log-likelihood ratios of all 68 x 68 transitions form one array literal.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.spans import (
    Detector,
    add_uncovered,
    detect,
    detect_all,
    let,
    replace_spans,
)

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        lambda m: F.length(F.regexp_extract(m, _ASSIGNMENT, 2)) >= 8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
MASK = "[secret]"
TOKEN_CHARACTER = "[A-Za-z0-9+/=_-]"

# States shared by both models: a start-of-token marker and the valid token characters.
_START = "^"
_STATES = _START + string.ascii_letters + string.digits + "+/=_-"
_SMOOTHING = 0.02
_MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class RandomnessModel:
    """Likelihood-ratio classifier for random tokens.

    `weights` holds log P(next | previous, random) - log P(next | previous, ordinary).

    A token is a secret if it has at least `min_length` characters and a log-likelihood ratio of at
    least `min_evidence`; 14 corresponds to odds of about a million to one. Numbers and tokens with
    few distinct characters, such as separator lines or padding, are never flagged.
    """

    weights: tuple[float, ...]
    min_length: int = 16
    min_evidence: float = 14.0

    def evidence(self, token: Column) -> Column:
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, i: acc + weights[i]
        )

    def is_random(self, token: Column) -> Column:
        has_enough_distinct = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
        )
        return (
            (self.evidence(token) >= self.min_evidence)
            & token.rlike("[A-Za-z]")
            & has_enough_distinct
        )


def _transitions(token: Column) -> Column:
    """Return the index of each of the token's transitions in the flattened transition matrix."""
    characters = F.split(F.concat(F.lit(_START), token), "")
    states = F.transform(
        characters, lambda character: F.instr(F.lit(_STATES), character) - 1
    )

    def encode_transitions(state_ids: Column) -> Column:
        prev_states, next_states = (
            F.slice(state_ids, start, F.size(state_ids) - 1) for start in (1, 2)
        )
        return F.zip_with(prev_states, next_states, lambda a, b: a * len(_STATES) + b)

    return let(states, encode_transitions)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models from the `sample` column and its `is_random` label.

    Rows with a null in either column are ignored, as are characters that are invalid in tokens.
    If either class has no samples, the model detects nothing.
    """
    token = F.array_join(
        F.regexp_extract_all("sample", F.lit(f"{TOKEN_CHARACTER}+"), 0), ""
    )
    transitions = samples.select(
        "is_random", F.explode(_transitions(token)).alias("step")
    ).dropna()
    n_states = len(_STATES)
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // n_states] += count
    if len({is_random for is_random, _ in totals}) < 2:
        return RandomnessModel((0.0,) * n_states**2)

    def log_prob(is_random: bool, transition: int) -> float:
        prob = (counts[is_random, transition] + 1 / n_states) / (
            totals[is_random, transition // n_states] + 1
        )
        return math.log((1 - _SMOOTHING) * prob + _SMOOTHING / n_states)

    ratios = (
        log_prob(True, transition) - log_prob(False, transition)
        for transition in range(n_states**2)
    )
    return RandomnessModel(tuple(round(ratio, 2) for ratio in ratios))


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return the spans of regex matches, plus any random tokens those matches don't cover."""
    random_detector = Detector(
        RANDOM_KIND, f"{TOKEN_CHARACTER}{{{model.min_length},}}", model.is_random
    )
    return add_uncovered(
        detect_all(text, SECRET_DETECTORS),
        detect(text, random_detector, len(SECRET_DETECTORS)),
        RANDOM_KIND,
    )


def masked(text: Column, model: RandomnessModel) -> Column:
    """Replace every secret in the text with `MASK`. Null input returns null."""
    return let(
        secret_spans(text, model),
        lambda spans: replace_spans(text, spans, lambda _: F.lit(MASK)),
    )


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return `doc_id`, the `spans` of detected secrets and the masked `text` for each row.

    Null or empty texts have no spans and are returned unchanged. Texts are never truncated. Spans
    with the same start follow the order of `SECRET_DETECTORS`, and overlapping spans share one
    mask. Rows are scanned independently, even if their IDs are null or duplicated. Extra columns
    are ignored regardless of name, and empty input returns no rows.
    """
    annotated = docs.select(
        "doc_id", "text", secret_spans(F.col("text"), model).alias("spans")
    )
    text = replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit(MASK))
    return annotated.select("doc_id", "spans", text.alias("text"))
