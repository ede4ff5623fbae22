import sys
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import plans
from tallyloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from tallyloom.llm.transducer import MergeTransducer, Utf8StreamDecoder, compile_merges
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_table_rows

BYTES = [bytes([byte]) for byte in range(256)]
# Synthetic test bytes used to generate deliberately malformed UTF-8.
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"


@cache
def both_encoders(name=plans.BYTE_RANKS):
    tokens = read_ranks(plans.resolve_tokenizer_path(name))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpeCodec(tokens, compile_merges(tokens)), reference


@pytest.mark.parametrize("name", [plans.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
@given(
    st.lists(
        st.text(" \n\t\xa0 'stalehin-.0é語")
        | st.text(st.characters(max_codepoint=0x52F))
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=200)
def test_token_ids_match_tiktoken_and_round_trip(name, texts):
    codec, reference = both_encoders(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_pre_tokenization_matches_tiktoken_for_all_unicode_letters_and_digits():
    codec, reference = both_encoders()
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    texts = [
        "'s ".join([*characters[i : i + 500], ""])
        for i in range(0, len(characters), 500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_transducer_has_bounded_lookahead_and_state_count():
    tokens = [*BYTES, b"aa", b"ab", b"aaaa", b"aab"]
    transducer = MergeTransducer(tokens, compile_merges(tokens))
    state, bytes_emitted, visited_states = 0, 0, set()
    for bytes_read, byte in enumerate(b"a" * 500 + b"aab" * 200, 1):
        state, lengths = transducer.step(state, byte)
        bytes_emitted += sum(lengths)
        visited_states.add(state)
        assert bytes_read - bytes_emitted <= 8
    assert len(visited_states) < 20


@pytest.mark.parametrize("most_transitions", [2, 1000])
def test_state_eviction_and_batching_do_not_change_tokens(most_transitions):
    tokens = [*BYTES, b"aa", b"ab", b"aaaa", b"aab"]
    transducer = MergeTransducer(tokens, compile_merges(tokens), most_transitions)
    for n_copies in (1, 40, 100, 0):
        pre_tokens = pa.array(["aaaaab", "", "aab"] * n_copies + ["a" * 11])
        assert transducer.cut(pre_tokens).tolist() == [4, 2, 3] * n_copies + [
            4,
            4,
            2,
            1,
        ]


def test_compile_merges_rejects_unreachable_token():
    with pytest.raises(ValueError, match="rank 256"):
        compile_merges([*BYTES, b"abc"])


@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=5).map(bytes)))
@settings(deadline=None, max_examples=500)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_emits_multibyte_character_on_its_last_token():
    codec, reference = both_encoders()
    ids = [reference.encode_single_token(bytes([byte])) for byte in "a🙂".encode()]
    assert list(codec.stream([token] for token in ids)) == ["a", "", "", "", "🙂", ""]


@pytest.mark.parametrize("packed", [False, True])
def test_documents_round_trip(spark, packed):
    rows = make_edge_case_rows()
    ranks_path = plans.resolve_tokenizer_path(plans.BYTE_RANKS)
    reference = both_encoders()[1]
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "token_ids"),
        ranks_path,
        packed=packed,
    )
    result = decode_documents(encoded_df, ranks_path, name="back").collect()
    assert_conflicting_columns_preserved(result)
    assert_same_rows(
        ((row.doc_id, row.back) for row in result),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    for row in result:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == reference.encode_ordinary(row.text or "") and row.n_tokens == len(
            ids
        )


def test_handles_null_ids_and_empty_input(spark):
    ranks_path = plans.resolve_tokenizer_path(plans.BYTE_RANKS)
    assert encode_documents(create_documents_df(spark, []), ranks_path).collect() == []
    lead_byte_id = both_encoders()[1].encode_single_token(b"\xc3")
    ids_df = create_local_df(
        spark, [(None,), ([],), ([lead_byte_id],)], "token_ids array<int>"
    )
    assert [row.text for row in decode_documents(ids_df, ranks_path).collect()] == [
        "",
        "",
        "\ufffd",
    ]


def test_byte_bpe_round_trip_plan(spark, data_root):
    data_dir = data_root / "sf0.001"
    reference = both_encoders()[1]
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = np.array(reference.encode_ordinary(doc["text"]), "<u4")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(ids).hexdigest(),
                sha256(doc["text"].encode()).hexdigest(),
            )
        )
    result_df = plans.byte_bpe_round_trip(spark, data_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_same_rows(result_df.collect(), expected)
