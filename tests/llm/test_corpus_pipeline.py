"""End-to-end tests of the pipeline stages on a corpus with known defects. The texts and password are synthetic."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    make_near_duplicate,
    with_conflicting_columns,
)
from txnlake.llm.jobs import PACKING_TOKENIZER, read_table
from txnlake.llm.secret_scan import MASK
from txnlake.llm.token_ids import ID_TYPE, tokenizer_path
from txnlake.session import materialize_columns, create_small_dataframe


def write_data_dir(spark, output_dir, rows, labels) -> str:
    null_string = lit(None).cast("string")
    extra_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("bigint"),
    }
    docs = documents(spark, rows).withColumns(
        extra_columns | {"secrets": lit("own"), "deleted_runs": lit("own")}
    )
    with_conflicting_columns(docs).write.parquet(str(output_dir / "documents.parquet"))
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_fixes_defects_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: f"{generate_text(rng, 150)}\n{generate_text(rng, 60)}"
        for doc_id in [*range(20), None]
    }
    single_line = generate_text(rng, 300)
    unique_line = generate_text(rng, 100)
    secret_prefix = generate_text(rng, 200) + " password="
    dirty = {
        30: single_line,
        31: make_near_duplicate(rng, single_line, 2),
        32: clean[0],
        33: f"{unique_line}\n{clean[1].splitlines()[1]}",
        34: f"{secret_prefix}c41f9e07ab35d8a216",
    }
    spam_rows = [(doc_id, "buy!! now!! " * 200) for doc_id in range(40, 49)]
    rows = [
        *clean.items(),
        (5, clean[5]),
        *dirty.items(),
        *spam_rows,
        (50, None),
        (51, ""),
    ]
    sf_dir = write_data_dir(spark, tmp_path, rows, [(0, 1), (1, 1), (2, 1), (40, 0)])

    expected = Counter(rows[: len(clean) + 1 + len(dirty)])
    stage_changes = [
        ([], []),
        ([(32, dirty[32]), (33, dirty[33])], [(33, unique_line)]),
        ([(31, dirty[31]), (5, clean[5])], []),
        ([(34, dirty[34])], [(34, secret_prefix + MASK)]),
    ]
    docs = source_df = read_table(spark, sf_dir, "documents")
    for (_, stage), (removed, added) in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        docs, expected = materialize_columns(
            stage(spark, docs, sf_dir)
        ), expected - Counter(removed) + Counter(added)
        assert (
            docs.schema == source_df.schema
            and Counter(collect_tuples(docs, "doc_id", "text")) == expected
        )
        assert docs.filter(
            "n_chars != length(text) OR secrets != 'own' OR deleted_runs != 'own'"
        ).isEmpty()

    tokens_by_doc = {doc_id: [] for doc_id, _ in expected}
    for segment in collect_records(
        corpus_pipeline.pack_into_sequences(spark, docs, sf_dir).orderBy("start")
    ):
        tokens_by_doc[segment["doc_id"]] += np.frombuffer(
            segment["ids"], ID_TYPE
        ).tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    assert (
        Counter(
            (doc_id, tokenizer.decode(tokens[:-1]))
            for doc_id, tokens in tokens_by_doc.items()
        )
        == expected
    )


def test_short_frequent_line_is_kept_only_in_first_document(spark, tmp_path):
    rows = [
        (doc_id, f"own {doc_id}\nBack to top\nend {doc_id}") for doc_id in range(30)
    ]
    docs = documents(spark, [*rows, (30, "Back to top")])
    expected = [
        rows[0],
        *((doc_id, f"own {doc_id}\nend {doc_id}") for doc_id in range(1, 30)),
    ]
    assert (
        collect_tuples(
            corpus_pipeline.delete_repeated_lines(spark, docs, str(tmp_path))
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).isEmpty()
