import math
import random
from collections import Counter

import pytest

from tallyloom.llm import plans
from tallyloom.llm.frames import store
from tallyloom.llm.quality import (
    RULES,
    apply_rules,
    binomial_upper_bound,
    calibrate_thresholds,
    compute_quality_metrics,
)
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, read_table_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_computes_metrics_and_applies_rules_to_edge_case_rows(spark):
    text_at_repetition_limit = "a b c d e " + generate_text(1, 40) + " a b c d e"
    rows = [
        (*row, None, None)
        for row in make_edge_case_rows(
            text_at_repetition_limit,
            "x " * 12,
            generate_text(2, 10),
            generate_text(3, 9),
        )
    ]
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "N_WORDS")
    )
    labels_df = create_local_df(
        spark,
        [(None, 1, 0), (14, None, 0), (15, 1, 0), (15, 1, 0), (17, 7, 0)],
        LABELS_SCHEMA,
    )
    result = apply_rules(
        metrics_df, calibrate_thresholds(metrics_df, labels_df)
    ).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    for row in result:
        assert [
            row[name] for name in BASE_METRIC_COLUMNS
        ] == compute_expected_base_metrics(row.text)
        assert row.kept == (not row.base_failed) and row.broken_rules == []


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_quality_metrics(create_documents_df(spark, []))
    assert (
        apply_rules(
            metrics_df,
            calibrate_thresholds(metrics_df, create_local_df(spark, [], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_value_equal_to_cutoff_passes(spark):
    cutoffs = {**dict.fromkeys(RULES, math.inf), "symbols": 0.5}
    thresholds_df = create_local_df(
        spark, [("en", cutoffs)], "stratum string, cutoffs map<string, double>"
    )
    docs_df = create_documents_df(
        spark,
        [(n_symbols, generate_text(1, 20) + "#" * n_symbols) for n_symbols in (10, 11)],
    )
    result = collect_by_key(
        apply_rules(compute_quality_metrics(docs_df), thresholds_df)
    )
    assert (result[10]["broken_rules"], result[11]["broken_rules"]) == ([], ["symbols"])


@pytest.mark.parametrize(
    "events, trials, risk", [(0, 100, 0.05), (3, 200, 0.0125), (40, 500, 0.001)]
)
def test_binomial_tail_probability_at_upper_bound_equals_risk(events, trials, risk):
    rate = binomial_upper_bound(events, trials, risk)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert (
        tail == pytest.approx(risk) and binomial_upper_bound(trials, trials, risk) == 1
    )


def test_each_stratum_uses_only_cutoffs_validated_on_its_holdout(spark, as_if_large):
    rng, rows, labels = random.Random(0), [], []
    for lang, size in {"prose": 2400, None: 1200, "markup": 200, "scarce": 20}.items():
        for _ in range(size):
            is_good = lang == "markup" or rng.random() < 0.7
            n_symbols = (
                rng.randint(0, 3)
                if is_good and lang != "markup"
                else rng.randint(8, 20)
            )
            labels.append((len(rows), int(is_good), 0))
            rows.append(
                (len(rows), generate_text(len(rows), 20) + "#" * n_symbols, lang, "web")
            )
    metrics_df = store(compute_quality_metrics(create_documents_df(spark, rows)))
    labels_df = create_local_df(
        spark, [label for label in labels if label[0] % 4], LABELS_SCHEMA
    )
    thresholds_df = calibrate_thresholds(metrics_df, labels_df, false_rejection=0.05)

    thresholds = collect_by_key(thresholds_df)
    assert set(thresholds) == {"prose", None, "markup"}
    symbol_cutoffs = {
        lang: dict(row["cutoffs"])["symbols"] for lang, row in thresholds.items()
    }
    assert symbol_cutoffs["prose"] < 8 / 20 and symbol_cutoffs["markup"] >= 20 / 20
    assert all(
        binomial_upper_bound(0, row["n_held_out"], 0.05 / 4) <= row["bound"] + 1e-12
        for row in thresholds.values()
    )
    assert all(row["bound"] <= 0.05 for row in thresholds.values())
    unlabelled = (
        apply_rules(metrics_df, thresholds_df).filter("doc_id % 4 = 0").collect()
    )
    confusion_counts = Counter(
        (row.lang, labels[row.doc_id][1], row.kept) for row in unlabelled
    )
    for lang in ("prose", None):
        assert (
            confusion_counts[lang, 1, False] <= 0.05 * confusion_counts[lang, 1, True]
            and confusion_counts[lang, 0, True] == 0
        )
    assert (
        confusion_counts["markup", 1, False]
        == confusion_counts["scarce", 1, False]
        == confusion_counts["scarce", 0, False]
        == 0
    )


def test_quality_verdicts_plan(spark, data_root):
    data_dir = data_root / "sf0.1"
    result = collect_by_key(plans.quality_verdicts(spark, data_dir))
    for doc in read_table_rows(data_dir, "documents")[:500]:
        assert [
            result[doc["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ] == compute_expected_base_metrics(doc["text"])
    labelled = [
        (label["quality"], result[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    confusion_counts = Counter(
        (quality, row["kept"]) for quality, row in labelled if not row["base_failed"]
    )
    assert (
        confusion_counts[1, False] < 0.02 * confusion_counts[1, True]
        and confusion_counts[0, False] > 2 * confusion_counts[0, True]
    )
