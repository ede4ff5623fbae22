"""Jobs for preparing sequence tagging datasets, training and applying taggers, and evaluating logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.labels import label_code
from tallyloom.functions.sequences import IGNORE_INDEX, pad_sequence
from tallyloom.jobs.output import JobOutput, job_output
from tallyloom.jobs.training_results import write_model, write_test_reports
from tallyloom.models.network import Network
from tallyloom.models.store import MAX_UNITS, load_network
from tallyloom.models.training import train
from tallyloom.operators.datasets import row_counts
from tallyloom.operators.metrics import averaged_metrics, classification_report
from tallyloom.operators.subwords import WordPieces, explode_subwords, subword_encode
from tallyloom.operators.tagging import (
    decode_logged_predictions,
    network_tagger,
    tag_corpus,
    tag_pieces,
    previous_token,
    hash_token_features,
)
from tallyloom.operators.vocabulary import (
    build_vocabulary,
    encode_tokens,
    index_labels,
    token_ids,
)
from tallyloom.runtime.parallel import repartition_small_scan, run_concurrently
from tallyloom.runtime.paths import check_paths
from tallyloom.runtime.small import collect_bounded
from tallyloom.runtime.storage import materialize
from tallyloom.sources.tables import read_with_schema

# Reserved entries at the start of the word index: the padding and out-of-vocabulary tokens.
SPECIAL_TOKENS = ("<PAD>", "<UNK>")
PAD_ID, UNKNOWN_ID = range(2)
# Fallback class used when the training data has no tags.
OTHER_TAG = "X"


def build_word_index(sentences: DataFrame) -> DataFrame:
    """Build the training vocabulary as ``token_id, token, n``.

    <PAD> and <UNK> come first, then words by descending frequency, with ties broken by first occurrence.
    """
    return build_vocabulary(
        sentences.filter("split = 'train'"),
        "tokens",
        SPECIAL_TOKENS,
        ties_by="sentence_id",
    )


def build_tag_indexes(sentences: DataFrame) -> DataFrame:
    """Return the training tags with their counts and their indexes by first occurrence, frequency and name."""
    indexes_df = index_labels(
        sentences.filter("split = 'train'"), "tags", "sentence_id", "split"
    )
    return indexes_df.drop("split").withColumnRenamed("label", "tag")


def prepare_word_tagging(
    spark: SparkSession, sentences: str, output: str, length: int = 64
) -> DataFrame:
    """Encode non-empty tagged sentences as fixed-length sequences of word ids and tag ids.

    Writes ``dataset`` (partitioned by split), ``word_index``, ``tag_index`` and ``rejects``.
    """
    with job_output(spark, output, sentences) as out:
        source_df = read_with_schema(spark, sentences, "tagged_sentences")
        word_index_future = out.start(_write_word_index, out, source_df)
        labeled_df = _with_tag_ids(out, source_df, "frequency", keep_empty=False)
        truncated_df = labeled_df.select(
            "sentence_id",
            "split",
            "tag_ids",
            F.slice("tokens", 1, length).alias("words"),
        )
        dataset_df = encode_tokens(
            truncated_df,
            "sentence_id",
            "words",
            token_ids(word_index_future.result()),
            "words",
            UNKNOWN_ID,
        ).select(
            "sentence_id",
            "split",
            pad_sequence("words", length, PAD_ID).alias("input_ids"),
            pad_sequence("tag_ids", length, IGNORE_INDEX).alias("label_ids"),
        )
        return out.table("dataset", dataset_df, ["split"])


def prepare_subword_tagging(
    spark: SparkSession, sentences: str, word_pieces: str, output: str, length: int = 64
) -> DataFrame:
    """Encode tagged sentences as subword ids with an attention mask and aligned word and tag ids.

    Writes ``dataset`` (partitioned by split), ``tag_index`` and ``rejects``.
    """
    with job_output(spark, output, sentences, word_pieces) as out:
        vocabulary_future = out.start(
            WordPieces.load, read_with_schema(spark, word_pieces, "word_pieces")
        )
        labeled_df = _with_tag_ids(
            out,
            read_with_schema(spark, sentences, "tagged_sentences"),
            "appearance",
            keep_empty=True,
        )
        dataset_df = subword_encode(
            labeled_df, "tokens", "tag_ids", vocabulary_future.result(), length
        )
        return out.table(
            "dataset", dataset_df.drop("tokens", "tags", "tag_ids"), ["split"]
        )


def train_word_tagger(
    spark: SparkSession,
    sentences: str,
    output: str,
    epochs: int = 20,
    length: int = 64,
    hash_width: int = 2**17,
) -> DataFrame:
    """Train a tagger on word, word-form and previous-word features, and tag the test sentences.

    Every word and previous word, regardless of frequency, is hashed into ``hash_width`` weights per tag; set it to a
    few times the vocabulary size. The corpus is aggregated to counts per word, context and tag before training.
    Writes ``predictions``, ``word_index``, ``tag_index``, ``model``, ``history``, ``metrics`` and ``class_report``.
    """
    with job_output(spark, output, sentences) as out:
        source_df = read_with_schema(spark, sentences, "tagged_sentences")
        tag_names_future = out.start(_collect_tag_names, out, source_df)
        out.start(_write_word_index, out, source_df)
        truncated_df = source_df.withColumn(
            "tokens", F.slice("tokens", 1, length)
        ).withColumnRenamed("tags", "true_tags")
        exploded_tokens = F.posexplode("tokens").alias("pos", "token")
        true_tag = F.expr("true_tags[pos] AS true_tag")
        tokens_df = truncated_df.filter("split != 'test'").select("*", exploded_tokens)
        counts_df = row_counts(
            tokens_df,
            "split",
            "token",
            previous_token("tokens", F.col("pos")).alias("before"),
            true_tag,
        )
        features = hash_token_features(F.col("token"), F.col("before"), hash_width)
        examples_df = materialize(
            counts_df.select("split", "true_tag", "n", features.alias("features"))
        )

        tag_names = tag_names_future.result()
        history = train(
            _with_labels(examples_df, "true_tag", tag_names),
            Network.untrained(hash_width, tag_names),
            epochs,
            penalty=1e-6,
        )
        tagger = network_tagger(write_model(out, history, "word_tagger"))
        tagged_df = tagger(truncated_df.filter("split = 'test'"), "sentence_id").select(
            "*", exploded_tokens
        )
        token_tags_df = tagged_df.select(
            "sentence_id", "pos", "token", true_tag, F.expr("tags[pos] AS pred_tag")
        )
        predictions_df = out.table("predictions", token_tags_df)
        write_test_reports(out, predictions_df, "true_tag", "pred_tag")
        return predictions_df


def tag_lines(spark: SparkSession, lines: str, trained: str, output: str) -> DataFrame:
    """Tag a table of raw text lines of any length using the model that train-word-tagger saved in ``trained``.

    Writes ``tagged``: the tokens and tags of every line with at least one token.
    """
    with job_output(spark, output, lines, f"{trained}/model") as out:
        tagger = network_tagger(load_network(spark, f"{trained}/model", "word_tagger"))
        return out.table(
            "tagged",
            tag_corpus(
                repartition_small_scan(read_with_schema(spark, lines, "text_lines")),
                "line_id",
                "line",
                tagger,
            ),
        )


def train_subword_tagger(
    spark: SparkSession,
    sentences: str,
    word_pieces: str,
    output: str,
    epochs: int = 24,
    length: int = 64,
) -> DataFrame:
    """Train a linear tagging head on frozen subword embeddings and tag the test sentences.

    Embeddings are context-independent, so the corpus is aggregated to counts per subword and tag, and
    training cost does not grow with corpus size. Writes ``predictions``, ``tag_index``, ``model``,
    ``history``, and the test ``metrics`` and ``class_report``.
    """
    with job_output(spark, output, sentences, word_pieces) as out:
        source_df = read_with_schema(spark, sentences, "tagged_sentences")
        vocabulary_df = read_with_schema(spark, word_pieces, "word_pieces")
        tag_names_future = out.start(_collect_tag_names, out, source_df)
        subwords_df = explode_subwords(
            repartition_small_scan(source_df), WordPieces.load(vocabulary_df), length
        )
        counts_df = row_counts(
            subwords_df.filter("split != 'test'"), "split", "piece_id", "tag"
        )
        examples_df = materialize(
            counts_df.join(
                vocabulary_df.selectExpr("piece_id", "vector AS features"), "piece_id"
            )
        )

        tag_names = tag_names_future.result()
        initial_network = Network.untrained(
            len(vocabulary_df.first()["vector"]), tag_names
        )
        network = write_model(
            out,
            train(
                _with_labels(examples_df, "tag", tag_names),
                initial_network,
                epochs,
                penalty=1e-5,
            ),
            "tagger",
        )
        tagged_df = tag_pieces(
            subwords_df.filter("split = 'test'"), vocabulary_df, network
        )
        predictions_df = out.table(
            "predictions",
            tagged_df.select("sentence_id", "pos", "piece", "true_tag", "pred_tag"),
        )
        write_test_reports(out, predictions_df, "true_tag", "pred_tag")
        return predictions_df


def decode_tagger_logs(
    spark: SparkSession,
    logs: str,
    sentences: str,
    word_pieces: str,
    models: str,
    length: int = 64,
) -> DataFrame:
    """Decode padded tag id arrays logged by external word and subword taggers, aligned with words and true tags.

    The ids are class indexes of the saved model 'tagger'.
    """
    check_paths(spark, [logs, sentences, word_pieces, models])
    vocabulary, head = run_concurrently(
        spark,
        lambda: WordPieces.load(read_with_schema(spark, word_pieces, "word_pieces")),
        lambda: load_network(spark, models, "tagger"),
    )
    logs_df = read_with_schema(spark, logs, "tagger_outputs")
    source_df = read_with_schema(spark, sentences, "tagged_sentences")
    return decode_logged_predictions(
        logs_df, source_df, vocabulary, head.class_names, length
    )


def evaluate_tagger_logs(
    spark: SparkSession,
    logs: str,
    sentences: str,
    word_pieces: str,
    models: str,
    output: str,
    length: int = 64,
) -> DataFrame:
    """Compute accuracy and macro-averaged precision and recall for each logged tagger and split.

    Positions whose id does not map to a tag are counted as ``undecoded`` and not scored. Writes ``metrics`` and
    ``class_report`` (precision, recall, F1 and support per tag).
    """
    with job_output(spark, output, logs, sentences, word_pieces, models) as out:
        group_cols = ["model", "split"]
        decoded_df = decode_tagger_logs(
            spark, logs, sentences, word_pieces, models, length
        )
        confusion_df = materialize(
            row_counts(
                decoded_df,
                *group_cols,
                F.col("true_tag").alias("label"),
                F.col("pred_tag").alias("pred"),
            )
        )
        decoded_counts_df = confusion_df.filter("pred IS NOT NULL")
        out.report(
            "class_report",
            classification_report(
                decoded_counts_df, group_cols, name="tag", counted=True
            ),
        )
        undecoded_counts_df = confusion_df.groupBy(*group_cols).agg(
            F.expr("sum(IF(pred IS NULL, n, 0)) AS undecoded")
        )
        macro_metrics_df = (
            averaged_metrics(decoded_counts_df, group_cols, counted=True)
            .filter("averaging = 'macro'")
            .join(undecoded_counts_df, group_cols)
        )
        return out.table(
            "metrics",
            macro_metrics_df.select(
                *group_cols, "n", "undecoded", "accuracy", "precision", "recall"
            ),
        )


def _write_word_index(out: JobOutput, sentences: DataFrame) -> DataFrame:
    return out.table("word_index", build_word_index(sentences))


def _write_tag_index(out: JobOutput, sentences: DataFrame, order: str) -> DataFrame:
    return out.table(
        "tag_index",
        build_tag_indexes(sentences).selectExpr("tag", f"by_{order} AS tag_id", "n"),
    )


def _collect_tag_names(out: JobOutput, sentences: DataFrame) -> list[str]:
    tag_index = collect_bounded(
        _write_tag_index(out, sentences, "frequency"), MAX_UNITS, "tags"
    )
    return tag_index.sort_by("tag_id")["tag"].to_pylist() or [OTHER_TAG]


def _with_tag_ids(
    out: JobOutput, sentences: DataFrame, order: str, keep_empty: bool
) -> DataFrame:
    """Add ``tag_ids``. Quarantine sentences with tags unseen in training and, unless ``keep_empty``, empty ones."""
    tag_index_df = _write_tag_index(out, sentences, order)
    encoded_df = encode_tokens(
        repartition_small_scan(sentences),
        "sentence_id",
        "tags",
        tag_index_df,
        "tag_ids",
    )
    reason = F.when(F.exists("tag_ids", F.isnull), "unknown_tag")
    if not keep_empty:
        reason = reason.when(F.size("tags") == 0, "empty")
    out.quarantine(
        encoded_df.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("tag_ids")
    )
    return encoded_df.filter(reason.isNull())


def _with_labels(
    examples_df: DataFrame, tag_col: str, tag_names: list[str]
) -> DataFrame:
    return examples_df.withColumn(
        "label", label_code(F.col(tag_col), tag_names)
    ).filter("label IS NOT NULL")
