"""Quality filters calibrated to bound the false rejection rate ("learn then test", Angelopoulos et al., 2021).

Half of the labelled texts are used to propose increasingly strict candidate cutoffs. The other half is held out:
each stratum tests the candidates in order while an exact binomial bound on its false rejection rate stays within
the limit. Fixed-sequence testing needs no correction across candidates, and a Bonferroni correction covers the strata.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.names import unique_column_name
from tallyloom.llm.frames import materialize_with_size, map_texts, store, expand_struct
from tallyloom.llm.texts import (
    GOLDEN_GAMMA,
    WordBatch,
    span_mask,
    segment_ids,
    span_hashes,
    segment_sums,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.storage import release

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "text_hash",
]

# Each rule is a (numerator, denominator) pair and rejects documents whose ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "short_lines": ("n_lines", "n_words"),
    "short_text": ("1", "n_words"),
}
# Cutoffs come from a fixed log-scale grid with this many points per doubling, starting below any nonzero value.
GRID_PER_DOUBLING = 8
GRID_START = 2.0**-32
# One cost per candidate: the number of bad documents a cutoff must reject to offset one false rejection.
FALSE_REJECTION_COSTS = (300, 100, 30, 10, 3, 1)


def compute_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add metrics over each full text, and ``base_failed`` for texts with under 10 words or over 20% repeated words.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text.
    Null or empty texts get all zeros and fail. Rows are independent, so duplicate rows and empty input are supported.
    """
    metrics = map_texts(
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
        text,
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    too_short = F.col("n_words") < MIN_WORDS
    return expand_struct(repartition_small_scan(docs), metrics).withColumn(
        "base_failed", too_short | too_repetitive
    )


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    false_rejection: float = 0.02,
    confidence: float = 0.95,
    stratum: str = "lang",
    key: str = "doc_id",
    label: str = "quality",
) -> DataFrame:
    """Calibrate ``cutoffs`` per ``stratum`` from the quality metrics of all documents labelled good (1) or bad (0).

    With probability ``confidence``, simultaneously for all strata, the cutoffs reject at most a ``false_rejection``
    fraction of the distinct good texts that pass the base rules. ``bound`` is the upper confidence bound on that
    fraction, computed from ``n_held_out`` texts. Strata with too few labels to meet the bound are omitted.
    Null is treated as its own stratum; null keys and labels are ignored.
    """
    if not (0 < false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection and the confidence must lie between 0 and 1"
        )
    passing_docs = docs.filter(~F.col("base_failed")).select(
        F.col(key).alias("key"),
        F.col(stratum).alias("stratum"),
        "text_hash",
        _rule_values().alias("values"),
    )
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("good")
    ).filter("good IN (0, 1)")
    distinct_labels = materialize_with_size(valid_labels.distinct())
    examples = store(
        lookup_join(passing_docs, distinct_labels, "key").drop("key").distinct()
    )
    is_held_out = F.col("text_hash") % 2 == 0

    candidates = [
        F.lit(cutoffs)
        for cutoffs in _propose_candidate_cutoffs(examples.filter(~is_held_out))
    ]
    losses = F.array(
        *(
            F.count_if(F.size(_violated_rules(F.col("values"), cutoffs)) > 0)
            for cutoffs in candidates
        )
    )
    held_out_good = examples.filter(is_held_out & (F.col("good") == 1))
    strata = materialize_with_size(
        held_out_good.groupBy("stratum").agg(
            F.count("*").alias("n_held_out"), losses.alias("losses")
        )
    )
    alpha = (1 - confidence) / max(strata.rows, 1)

    @F.arrow_udf("array<double>")
    def compute_bounds(n_rejected: pa.Array, n_held_out: pa.Array) -> pa.Array:
        rows = zip(n_rejected.to_pylist(), n_held_out.to_pylist())
        return pa.array(
            [
                [binomial_upper_bound(count, trials, alpha) for count in counts]
                for counts, trials in rows
            ]
        )

    # False rejections never decrease as candidates get stricter, so the passing candidates form a prefix.
    passing_bounds = F.filter("bounds", lambda bound: bound <= false_rejection)
    passing_strata = strata.frame.withColumn(
        "bounds", compute_bounds("losses", "n_held_out")
    ).filter(F.size(passing_bounds) > 0)
    cutoffs = F.map_from_arrays(
        F.lit(list(RULES)), F.get(F.array(*candidates), F.size(passing_bounds) - 1)
    )
    thresholds = store(
        passing_strata.select(
            "stratum",
            "n_held_out",
            F.array_max(passing_bounds).alias("bound"),
            cutoffs.alias("cutoffs"),
        )
    )
    release(distinct_labels.frame, examples, strata.frame)
    return thresholds


def apply_rules(
    docs: DataFrame, thresholds: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Check each document's quality metrics against its stratum's cutoffs, adding ``broken_rules`` and ``kept``.

    ``kept`` is true if the document passes both the calibrated and the base rules. A value equal to its cutoff
    passes. Only the base rules apply to strata without cutoffs.
    """
    join_key = unique_column_name("group", docs)
    cutoffs_col = unique_column_name("cutoffs", docs)
    ordered_cutoffs = F.array(*(F.col("cutoffs")[rule] for rule in RULES))
    cutoff_lookup = thresholds.select(
        F.struct("stratum").alias(join_key), ordered_cutoffs.alias(cutoffs_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, F.struct(F.col(stratum).alias("stratum"))),
        cutoff_lookup,
        join_key,
        "left",
    )
    violations = F.coalesce(
        F.when(
            ~F.col("base_failed"), _violated_rules(_rule_values(), F.col(cutoffs_col))
        ),
        F.array(),
    )
    evaluated = joined.withColumn("broken_rules", violations).drop(
        join_key, cutoffs_col
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(at most ``events`` in ``trials``) is ``alpha``."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    while low < (rate := (low + high) / 2) < high:
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > math.log(alpha) else (low, rate)
    return high


def _propose_candidate_cutoffs(examples: DataFrame) -> list[list[float]]:
    """For each cost and rule, return the most lenient cutoff that maximises ``bad rejected - cost * good rejected``."""
    grid_point = F.ceil(
        GRID_PER_DOUBLING * F.log2(F.greatest("value", F.lit(GRID_START)))
    ).alias("point")
    values = examples.select("good", F.posexplode("values").alias("rule", "value"))
    # Safe to collect: values are ratios of 32-bit counts, so each rule has at most about 500 grid points.
    histogram = (
        values.groupBy("rule", grid_point)
        .agg(F.count_if(F.col("good") == 1), F.count_if(F.col("good") == 0))
        .collect()
    )
    candidates = [[] for _ in FALSE_REJECTION_COSTS]
    for rule_idx in range(len(RULES)):
        bins_desc = sorted(
            (row[1:] for row in histogram if row.rule == rule_idx), reverse=True
        )
        grid_points, n_good, n_bad = np.array(bins_desc, np.int64).reshape(-1, 3).T
        cutoffs = np.append(math.inf, 2.0 ** ((grid_points - 1) / GRID_PER_DOUBLING))
        for candidate, cost in zip(candidates, FALSE_REJECTION_COSTS):
            candidate.append(
                float(
                    cutoffs[np.argmax(np.append(0, np.cumsum(n_bad - cost * n_good)))]
                )
            )
    return candidates


def _rule_values() -> Column:
    return F.array(
        *(
            F.try_divide(F.expr(numerator), F.expr(denominator))
            for numerator, denominator in RULES.values()
        )
    )


def _violated_rules(values: Column, cutoffs: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(values[i] > cutoffs[i], rule) for i, rule in enumerate(RULES)))
    )


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    data, offsets = words.data, words.byte_offsets
    is_char_start = data & 0xC0 != 0x80
    byte_masks = (
        np.isin(np.arange(256), list(byte_class))[data]
        for byte_class in COUNTED_BYTES.values()
    )

    window_starts, window_hashes = words.windows(REPEAT_WINDOW)
    duplicate_idx, match_idx = _find_duplicate_hashes(
        window_hashes, segment_ids(words.offsets)[window_starts]
    )
    repeat_starts = window_starts[np.concatenate([duplicate_idx, match_idx])]
    in_repeat = span_mask(len(words), repeat_starts, repeat_starts + REPEAT_WINDOW)

    line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    nonblank_lines = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, line_offsets))
    )
    line_text_ids = np.searchsorted(offsets, line_offsets[nonblank_lines], "right") - 1
    duplicate_lines, _ = _find_duplicate_hashes(
        span_hashes(
            data, line_offsets[nonblank_lines], line_offsets[nonblank_lines + 1]
        ),
        line_text_ids,
    )

    columns = [
        words.counts,
        segment_sums(words.in_word & is_char_start, offsets),
        *(segment_sums(mask, offsets) for mask in byte_masks),
        np.bincount(line_text_ids, minlength=len(texts)),
        np.bincount(line_text_ids[duplicate_lines], minlength=len(texts)),
        segment_sums(in_repeat, words.offsets),
        words.hash_of(words.offsets[:-1], words.offsets[1:]).view(np.int64),
    ]
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def _find_duplicate_hashes(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all but one occurrence of each hash per text, and the index of a match for each."""
    keys = hashes + text_ids.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches + 1], order[matches]
