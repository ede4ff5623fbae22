"""Tests for tokenization, word statistics, vocabularies and sequence encoding."""

import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tokenizers.models import WordPiece

from tallyloom.functions import text
from tallyloom.functions.sequences import align_labels, attention_mask, pad_sequence
from tallyloom.operators.subwords import WordPieces, subword_encode
from tallyloom.operators.tagging import decode_predictions, sentence_tagger, tag_corpus
from tallyloom.operators.vocabulary import build_vocabulary, encode_tokens, index_labels
from tallyloom.operators.words import frequent_pairs, word_cooccurrence, word_count
from tallyloom.plans.corpus import top_word_partners
from tallyloom.runtime.settings import BROADCAST_BYTES, overridden
from tallyloom.runtime.small import create_local_df
from tallyloom.sources.stopwords import english_stopwords
from tallyloom.sources.tables import read_table
from tests.support import (
    evaluate,
    get_physical_plan,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


def create_lines_df(spark, *lines):
    return create_local_df(spark, enumerate(lines), "id bigint, line string")


def test_tokenizers(spark):
    line = F.lit("Été à  Köln's x_1\té!")
    assert evaluate(spark, text.tokenize_on_spaces(line)) == [
        "Été",
        "à",
        "Köln's x_1\té!",
    ]
    assert evaluate(spark, text.tokenize_words(line)) == [
        "été",
        "à",
        "köln",
        "s",
        "x_1",
        "e",
    ]
    assert evaluate(spark, text.tokenize_words_and_punctuation(line)) == [
        "été",
        "à",
        "köln",
        "'",
        "s",
        "x_1",
        "e",
        "́",
        "!",
    ]


def test_remove_stopwords_drops_ascii_punctuation_and_keeps_duplicates(spark):
    tokens = text.tokenize_words_and_punctuation(F.lit("The film, the film — $5"))
    assert evaluate(spark, text.remove_stopwords(tokens, english_stopwords())) == [
        "film",
        "film",
        "—",
        "5",
    ]


def test_parse_tagged_splits_on_last_slash(spark):
    words, tags = text.parse_tagged(F.lit(" 1/2/NUM\tcup/NOUN stray / "))
    assert (evaluate(spark, words), evaluate(spark, tags)) == (
        ["1/2", "cup", ""],
        ["NUM", "NOUN", ""],
    )


def test_format_and_parse_tagged_round_trip(spark, awkward_dir):
    sentences_df = read_table(spark, awkward_dir, "tagged_sentences")
    parsed_df = sentences_df.select(
        "sentence_id", *text.parse_tagged(text.format_tagged("tokens", "tags"))
    )
    assert collect_sorted_rows(parsed_df) == collect_sorted_rows(
        sentences_df.drop("split")
    )


def test_empty_tokens_are_counted_only_with_keep_empty(spark):
    spaced_df = create_lines_df(spark, "a  b a", None)
    punctuated_df = create_lines_df(spark, "The cat, the hat.", None)
    assert collect_sorted_rows(word_count(spaced_df, "line")) == [("a", 2), ("b", 1)]
    assert collect_sorted_rows(word_count(spaced_df, "line", keep_empty=True)) == [
        ("", 1),
        ("a", 2),
        ("b", 1),
    ]
    pairs = [("cat", "hat", 1), ("cat", "the", 2), ("hat", "the", 2), ("the", "the", 1)]
    assert collect_sorted_rows(word_cooccurrence(punctuated_df, "line")) == pairs
    pairs_with_empty = [("", "cat", 1), ("", "hat", 1), ("", "the", 2), *pairs]
    assert (
        collect_sorted_rows(word_cooccurrence(punctuated_df, "line", keep_empty=True))
        == pairs_with_empty
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aAbé  ,", min_size=8, max_size=60), min_size=3, max_size=12))
def test_pair_counts_match_brute_force(spark, lines):
    counts = Counter(
        pair
        for line in lines
        for pair in combinations(sorted(re.findall(r"\w+", line.lower())), 2)
    )
    expected = sorted((*pair, n) for pair, n in counts.items())
    assert (
        collect_sorted_rows(word_cooccurrence(create_lines_df(spark, *lines), "line"))
        == expected
    )
    expected_frequent = [row for row in expected if 10 * row[2] >= counts.total()]
    assert (
        collect_sorted_rows(frequent_pairs(create_lines_df(spark, *lines), "line", 0.1))
        == expected_frequent
    )


@pytest.mark.parametrize(("ties_by", "order"), [(None, "bac"), ("id", "bca")])
def test_vocabulary_tie_breaking(spark, ties_by, order):
    sentences_df = create_local_df(
        spark, [(2, ["a"]), (1, ["c", "b", "b"])], "id bigint, tokens array<string>"
    )
    vocab_df = build_vocabulary(sentences_df, "tokens", ["<PAD>", "<UNK>"], ties_by)
    assert collect_sorted_rows(vocab_df.drop("n")) == list(
        enumerate(["<PAD>", "<UNK>", *order])
    )


def test_encoding_preserves_token_order_and_empty_rows(spark, at_any_scale):
    df = create_local_df(
        spark,
        [(1, ["b", "z", None, "a", "b"]), (2, []), (3, None)],
        "id int, tokens array<string>",
    )
    vocab_df = create_local_df(
        spark, [("a", 3, 1), ("b", 2, 2)], "token string, id int, n int"
    )
    encoded_df = encode_tokens(df, "id", "tokens", vocab_df, "ids", unknown=1)
    assert collect_sorted_rows(encoded_df.drop("tokens")) == [
        (1, [2, 1, 1, 3, 2]),
        (2, []),
        (3, []),
    ]


@pytest.mark.parametrize("budget", [10**6, 3000, 0])
def test_encoding_shuffles_only_when_vocabulary_exceeds_broadcast_threshold(
    spark, budget
):
    df = spark.range(120).selectExpr("id", "array('0', string(id), '1') AS tokens")
    vocab_df = spark.range(100).selectExpr(
        "string(id) AS token", "id", "1000 DIV (id + 1) AS n"
    )
    with overridden(spark, {BROADCAST_BYTES: str(budget)}):
        encoded_df = encode_tokens(df, "id", "tokens", vocab_df, "tokens", unknown=-1)
    assert ("Exchange" in get_physical_plan(encoded_df)) == (budget < 10**6)
    assert collect_sorted_rows(encoded_df) == [
        (key, [0, key if key < 100 else -1, 1]) for key in range(120)
    ]


def test_only_long_lines_are_shuffled_before_pair_counting(spark):
    plan = get_physical_plan(
        word_cooccurrence(spark.range(9).selectExpr("string(id) AS line"), "line")
    )
    aggregate_plan, short_lines_plan, long_lines_plan = re.split(r"Union|Range", plan)[
        :3
    ]
    assert [
        subplan.count("Exchange")
        for subplan in (aggregate_plan, short_lines_plan, long_lines_plan)
    ] == [1, 0, 1]


def test_top_word_partners_partially_aggregates_by_word_code_before_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(top_word_partners(spark, awkward_dir))
    assert re.search(
        r"Exchange hashpartitioning\(.*code1#\d+, code2#\d+, .*\n.*partial_sum", plan
    )
    assert "hashpartitioning(word1" not in plan


def test_word_code_table_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr("tallyloom.operators.words.WORD_CODES", 8)
    lines_df = spark.range(200).selectExpr(
        "concat_ws(' ', id, id + 1, id, repeat('x', 99), 'the end.') AS line"
    )
    pairs_df = word_cooccurrence(lines_df, "line", keep_empty=True, compact=True)
    dictionary_tokens = [
        row.token for row in spark.read.parquet(*pairs_df.inputFiles()).collect()
    ]
    assert len(dictionary_tokens) == 8 and 99 * "x" not in dictionary_tokens
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(
        word_cooccurrence(lines_df, "line", keep_empty=True)
    )


@pytest.mark.parametrize("budget", [10**6, 3000, 0])
def test_top_word_partners_matches_brute_force_at_any_broadcast_threshold(
    spark, tmp_path, budget
):
    long_line = " ".join(f"w{i % 300}" for i in range(350))
    lines = [
        None,
        "",
        " ,",
        "alone alone",
        "z é \uff41 \U0001d4b6 10 9 _",
        long_line,
        *["The cat, the w7."] * 40,
    ]
    data_dir = write_tables(
        tmp_path, text_lines=[(i % 2 or None, line) for i, line in enumerate(lines)]
    )
    counts = Counter(
        pair
        for line in filter(None, lines)
        for pair in permutations(re.findall(r"\w+", line.lower()), 2)
    )
    ranks, expected = Counter(), []
    for (word, partner), n in sorted(
        counts.items(), key=lambda item: (-item[1], item[0])
    ):
        if word != partner and ranks[word] < 5:
            ranks[word] += 1
            expected.append((word, ranks[word], partner, n))
    with overridden(spark, {BROADCAST_BYTES: str(budget)}):
        assert collect_sorted_rows(top_word_partners(spark, data_dir)) == sorted(
            expected
        )


@pytest.mark.parametrize("lines", [[], [(1, None), (2, "?")]])
def test_top_word_partners_is_empty_for_corpus_without_words(spark, tmp_path, lines):
    assert (
        collect_sorted_rows(
            top_word_partners(spark, write_tables(tmp_path, text_lines=lines))
        )
        == []
    )


def test_index_labels_raises_above_max_labels(spark, monkeypatch):
    monkeypatch.setattr("tallyloom.operators.vocabulary.MAX_LABELS", 3)
    df = spark.range(4).selectExpr(
        "id", "'train' AS split", "array(string(id)) AS tags"
    )
    assert len(index_labels(df.filter("id < 3"), "tags", "id", "split").collect()) == 3
    with pytest.raises(SparkRuntimeException, match="at most 3 labels"):
        index_labels(df, "tags", "id", "split").collect()


def test_encoding_does_not_truncate_long_sequences(spark):
    df = spark.range(1).selectExpr(
        "id", "transform(sequence(id, 199999), n -> string(n % 100)) AS tokens"
    )
    vocab_df = spark.range(100).selectExpr("string(id) AS token", "id", "1 AS n")
    assert (
        encode_tokens(df, "id", "tokens", vocab_df, "ids").select("ids").first()[0]
        == list(range(100)) * 2000
    )


def test_padding_attention_mask_and_label_alignment(spark):
    assert evaluate(spark, pad_sequence(F.lit([2, 0]), 4)) == [2, 0, 0, 0]
    assert evaluate(spark, attention_mask(F.lit([2, 0]), 4)) == [1, 1, 0, 0]
    assert evaluate(spark, pad_sequence(F.lit([1, 2, 3]), 2, -100)) == [1, 2]
    assert evaluate(
        spark, align_labels(F.lit([None, 0, 1, 1, None]), F.lit([5, 7]))
    ) == [-100, 5, 7, 7, -100]


def test_subword_tokenization_matches_tokenizers_package(spark, data_root, awkward_dir):
    for data_dir in (awkward_dir, str(data_root / "sf0.01")):
        pieces = WordPieces.load(read_table(spark, data_dir, "word_pieces"))
        model = WordPiece(pieces.ids, unk_token="[UNK]", max_input_chars_per_word=100)
        sentences_df = read_table(spark, data_dir, "tagged_sentences")
        subwords_by_sentence = dict(
            sentences_df.select("sentence_id", pieces.cut("tokens")).collect()
        )
        for row in read_table_rows(data_dir, "tagged_sentences"):
            expected = [
                (p.id, i)
                for i, token in enumerate(row["tokens"])
                for p in model.tokenize(token.lower())
            ]
            assert list(zip(*subwords_by_sentence[row["sentence_id"]])) == expected


def test_subword_vocabulary_requires_special_tokens(spark):
    with pytest.raises(ValueError, match=r"lacks \[CLS\], \[SEP\]"):
        WordPieces.load(
            create_local_df(
                spark, [("[PAD]", 0), ("[UNK]", 1)], "piece string, piece_id bigint"
            )
        )


def test_tag_corpus_accepts_python_function_as_tagger(spark):
    tagger = sentence_tagger(
        lambda: lambda tokens: ["UP" if token.istitle() else "LOW" for token in tokens]
    )
    tagged_df = tag_corpus(
        create_lines_df(spark, "Köln is big.", " "), "id", "line", tagger
    )
    assert collect_sorted_rows(tagged_df) == [
        (0, ["Köln", "is", "big", "."], ["UP", "LOW", "LOW", "LOW"])
    ]


def test_decoding_maps_subwords_to_words_and_skips_special_tokens(spark):
    pieces = WordPieces(
        {
            piece: i
            for i, piece in enumerate(
                ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "cat", "##s", "run"]
            )
        }
    )
    df = create_local_df(
        spark,
        [(7, ["cats", "run"], ["NOUN", "VERB"], [0, 1], [1, 0, 1, 5, 1, 1])],
        "id int, tokens array<string>, tags array<string>, tag_ids array<int>, pred_ids array<int>",
    )
    decoded_df = decode_predictions(
        subword_encode(df, "tokens", "tag_ids", pieces, 6), ["id"], ["NOUN", "VERB"]
    )
    expected = [
        (7, 1, "cats", "NOUN", "NOUN"),
        (7, 2, "cats", "NOUN", "VERB"),
        (7, 3, "run", "VERB", None),
    ]
    assert collect_sorted_rows(decoded_df) == expected
