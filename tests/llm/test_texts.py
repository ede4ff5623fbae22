import weakref

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.frames import map_batches
from tallyloom.llm.pre_tokens import spaced_words
from tallyloom.llm.texts import WordBatch, batch_slices
from tests.llm.corpora import split_words

texts = st.lists(
    st.none()
    | st.text("ab \n\0é\xa0", max_size=40)
    | st.text("ab", min_size=7, max_size=26),
    max_size=6,
)


@given(texts, st.integers(1, 3))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    words = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]
    windows = [
        tuple(doc_words[i : i + width])
        for doc_words in expected
        for i in range(len(doc_words) - width + 1)
    ]
    hashes = words.windows(width)[1].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(texts)
@settings(deadline=None)
def test_spaced_words_is_lossless(texts):
    parts, offsets = spaced_words(pa.array(texts, pa.string()))
    joined = [
        b"".join(parts[start:end].to_pylist()).decode()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert joined == [text or "" for text in texts]


@given(texts, st.integers(1, 50))
@settings(deadline=None)
def test_batch_slices_cover_each_row_once(texts, limit):
    rows = np.arange(len(texts))
    assert [
        row
        for batch_slice in batch_slices(pa.array(texts, pa.string()), limit)
        for row in rows[batch_slice]
    ] == rows.tolist()


def test_map_batches_garbage_collects_reference_cycles(spark, monkeypatch):
    live_batches = weakref.WeakSet()

    def count_words(batch):
        words = WordBatch(batch["text"])
        words.cycle = words
        live_batches.add(words)
        return [words.counts]

    empty_df = spark.range(0)
    monkeypatch.setattr(type(empty_df), "mapInArrow", lambda df, func, schema: func)
    (result_batch,) = map_batches(empty_df, count_words, "n bigint")(
        [pa.record_batch({"text": ["a b", "c"]})]
    )
    assert result_batch["n"].to_pylist() == [2, 1] and not live_batches
