import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import plans
from tallyloom.llm.ppm import (
    ALPHABET_SIZE,
    BOUNDARY_SYMBOL,
    fit_ppm,
    fit_unigrams,
    score_documents,
)
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, read_table_rows


class ReferencePpm:
    """Textbook PPM implementation that tracks excluded symbols in an explicit set."""

    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for (*context, symbol), count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for backoff in range(order + 1):
                self.successors[tuple(context[backoff:])][symbol] += count

    def grams(self, text):
        symbols = (
            [BOUNDARY_SYMBOL] * self.order
            + list(ascii_lower(text).encode())
            + [BOUNDARY_SYMBOL]
        )
        return zip(*(symbols[offset:] for offset in range(self.order + 1)))

    def probability(self, *ngram):
        probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.successors.get(ngram[backoff:-1]):
                denominator = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                if ngram[-1] in counts:
                    return probability * counts[ngram[-1]] / denominator
                probability *= len(counts) / denominator
                excluded |= set(counts)
        return probability / (ALPHABET_SIZE - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def compute_expected_baseline(counts, text):
    tokens = tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def test_scores_match_reference_implementation(spark, at_any_scale):
    rows = make_edge_case_rows("END end", "zzq xyzzy")
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "score")
    train_filter = F.col("doc_id") % 2 == 0
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    model = ReferencePpm(train_texts, 3)
    counts = Counter(token for text in train_texts for token in tokenize(text))

    unigrams, train_tokens = fit_unigrams(docs_df, train_filter)
    scored = score_documents(
        docs_df, [unigrams, fit_ppm(docs_df, train_filter, order=3)], ["doc_id", "text"]
    ).collect()
    assert len(scored) == len(rows) and train_tokens == counts.total()
    for row in scored:
        assert (row.n_tokens, row.n_known, row.base_score) == compute_expected_baseline(
            counts, row.text
        )
        assert row.score == pytest.approx(model.score(row.text))


def test_probabilities_sum_to_one_with_exclusion(spark):
    train_texts = ["abab", "ac", "bcd"]
    rows = [*enumerate(train_texts), *((100 + byte, chr(byte)) for byte in b"abcdz")]
    docs_df = create_documents_df(spark, rows)
    model = ReferencePpm(train_texts, 5)
    for row in score_documents(
        docs_df, [fit_ppm(docs_df, F.col("doc_id") < 100, order=5)], ["text"]
    ).collect():
        assert row.score == pytest.approx(model.score(row.text))
    for *context, _ in model.grams("abz"):
        assert sum(
            model.probability(*context, symbol) for symbol in range(ALPHABET_SIZE)
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "ab")]])
def test_empty_training_set_gives_uniform_distribution(spark, rows):
    docs_df = create_documents_df(spark, rows)
    train_filter = F.lit(False)
    scored_df = score_documents(
        docs_df,
        [
            fit_ppm(docs_df, train_filter, order=0),
            fit_unigrams(docs_df, train_filter)[0],
        ],
        ["doc_id"],
    )
    assert scored_df.collect() == [
        (1, pytest.approx(-3 * math.log10(ALPHABET_SIZE)), 2, 0, 0.0)
    ] * len(rows)


def test_language_model_scores_plan(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    model = ReferencePpm(train_texts, 4)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    scored = collect_by_key(plans.language_model_scores(spark, data_dir))
    for doc_id, text in texts.items():
        row = scored[doc_id]
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out,
            counts.total(),
        )
        assert (
            row["n_tokens"],
            row["n_known"],
            row["base_score"],
        ) == compute_expected_baseline(counts, text)
    assert all(
        scored[doc_id]["score"] == pytest.approx(model.score(texts[doc_id]))
        for doc_id in held_out
    )
