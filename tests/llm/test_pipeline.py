from collections import Counter

import corpus_pipeline
from tallyloom.llm import plans
from tallyloom.llm.byte_bpe import decode_documents
from tallyloom.llm.frames import store
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    assert_same_rows,
    create_documents_df,
    generate_text,
    save,
    with_conflicting_columns,
    replace_word,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(100)} | {
        100: generate_text("long", 5000)
    }
    # The toxic term is made up for the test.
    toxic = {
        doc_id: generate_text(doc_id, 97) + " grumtwerp" * 3
        for doc_id in range(200, 240)
    }
    duplicates = {300: clean[1], 301: replace_word(clean[2], 40, "changed")}
    overlapping = {
        doc_id: f"{generate_text(doc_id, 70)} {passage}" for doc_id in (400, 401)
    } | {402: passage}
    blank = {500: None, 501: ""}
    texts = clean | toxic | duplicates | overlapping | blank
    rows = [
        (doc_id, text, None, None if doc_id % 10 == 3 else "hot")
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(70), *range(200, 230)]
    ]
    data_dir = save(tmp_path, labels=create_local_df(spark, labels, LABELS_SCHEMA))

    stage_dfs = [
        with_conflicting_columns(
            create_documents_df(spark, [*rows, rows[5]]),
            "score",
            "n_removed",
            "epoch",
            "n_tokens",
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, span_deduplicated, mixed = (
        df.collect() for df in stage_dfs[1:-1]
    )

    assert {row.doc_id for row in non_toxic} == texts.keys() - toxic.keys()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        clean | overlapping | blank
    )
    expected_texts = (
        clean
        | blank
        | {doc_id: generate_text(doc_id, 70) + " " for doc_id in (400, 401)}
    )
    assert {
        row.doc_id: row.text for row in span_deduplicated
    } == expected_texts and all(
        row.n_chars == len(row.text or "") for row in span_deduplicated
    )
    sample_counts = Counter(row.doc_id for row in mixed)
    assert {
        sample_counts[row.doc_id] for row in span_deduplicated if row.source is None
    } == {2}
    assert {
        sample_counts[row.doc_id] for row in span_deduplicated if row.source == "hot"
    } == {0, 1}
    assert {value for row in mixed for value in row[5:]} == {"mine"}
    decoded_df = decode_documents(
        stage_dfs[-1], plans.resolve_tokenizer_path(plans.BYTE_RANKS)
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text", "round_trips").collect(),
        [(*row[:2], True) for row in mixed],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = save(
        tmp_path,
        documents=create_documents_df(spark, []),
        labels=create_local_df(spark, [], LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
