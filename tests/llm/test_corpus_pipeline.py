import pytest

from corpus_pipeline import STAGES, near_dedup, run
from forkline.llm.corpus import read_table
from forkline.llm.decontamination import find_contamination
from forkline.sources.scratch import materialize
from tests.comparison import get_physical_plan, collect_records, collect_sorted_tuples
from tests.llm.helpers import token_bytes

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


@pytest.fixture
def packed_ids(spark, frame, tmp_path):
    def run_pipeline(rows, benchmark_text):
        docs = frame(
            DOCUMENT_SCHEMA, [(*row, None, None, None, "extra") for row in rows]
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        frame("item_id long, text string", [(1, benchmark_text)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        token_ids_by_doc = {}
        for piece in collect_records(run(spark, str(tmp_path)).orderBy("start")):
            token_ids_by_doc[piece["doc_id"]] = (
                token_ids_by_doc.get(piece["doc_id"], b"") + piece["ids"]
            )
        return token_ids_by_doc

    return run_pipeline


def test_pipeline_applies_every_stage(packed_ids, prose):
    benchmark_text = prose(15)
    long_text = prose(20_000)
    bodies = [prose(40) for _ in range(9)]
    rows = [(n, f"{bodies[n]}\nAll rights reserved") for n in range(6)]
    # The password is fake test data.
    rows += [
        (6, f"{bodies[6]} [{benchmark_text}]"),
        (7, f"{bodies[7]} password=abc123xyz"),
        (None, bodies[8]),
    ]
    rows += [
        (10, long_text),
        (10, long_text),
        (11, f"{long_text} again"),
        (12, None),
        (13, ""),
        (14, "la " * 50),
    ]
    expected = dict(enumerate(bodies[:6])) | {
        6: f"{bodies[6]} []",
        7: f"{bodies[7]} password=<SECRET>",
    }
    expected |= {None: bodies[8], 10: long_text}
    assert packed_ids(rows, benchmark_text) == {
        doc_id: token_bytes(text, 0) for doc_id, text in expected.items()
    }


def test_empty_corpus_produces_no_sequences(packed_ids):
    assert packed_ids([], None) == {}


def test_stages_preserve_schema_and_most_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        result_df = materialize(stage(spark, docs, data_dir))
        assert (
            result_df.dtypes == docs.dtypes and result_df.count() > 0.8 * docs.count()
        )
        assert result_df.filter("n_chars <> length(text)").isEmpty()
        docs = result_df
    assert (
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_near_dedup_does_not_broadcast(spark, corpus, prose, stored_plans, tmp_path):
    texts = [prose(30) for _ in range(5)]
    deduplicated_df = near_dedup(
        spark, corpus(list(enumerate(texts * 2))), str(tmp_path)
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (n, text, "site") for n, text in enumerate(texts)
    ]
    assert stored_plans and not any(
        "Broadcast" in plan
        for plan in [*stored_plans, get_physical_plan(deduplicated_df)]
    )
