"""Test that a failed pipeline resumes after its last completed stage and ignores stale output."""

from pathlib import Path

import pytest

from readdress.llm.resumable import run_stages
from tests.llm import corpora
from tests.llm.corpora import index_by_doc_id


def make_multiples_filter(divisor):
    return lambda spark, docs, tables: docs.filter(f"doc_id % {divisor} = 0")


def dying(spark, docs, tables):
    raise RuntimeError("the application was lost")


STAGES = [("even", make_multiples_filter(2)), ("thirds", make_multiples_filter(3))]


@pytest.fixture
def corpus_of(tmp_path_factory):
    def write_corpus(n_docs):
        docs = [{"doc_id": doc_id} for doc_id in range(n_docs)]
        return corpora.write(tmp_path_factory.mktemp("tables"), {"documents": docs})

    return write_corpus


def test_restart_skips_completed_stages(spark, corpus_of, tmp_path):
    tables, output_dir = corpus_of(13), str(tmp_path)
    with pytest.raises(RuntimeError):
        list(run_stages(spark, [STAGES[0], ("thirds", dying)], tables, output_dir))

    first, last = run_stages(spark, [("even", dying), STAGES[1]], tables, output_dir)
    assert (first.reused, last.reused) == (True, False)
    assert set(index_by_doc_id(last.docs)) == {0, 6, 12}


def test_partial_write_reruns_stage_and_downstream_stages(spark, corpus_of, tmp_path):
    tables, output_dir = corpus_of(13), str(tmp_path)
    first_run = list(run_stages(spark, STAGES, tables, output_dir))
    Path(first_run[0].path, "_SUCCESS").unlink()

    rerun = list(run_stages(spark, STAGES, tables, output_dir))
    assert not any(checkpoint.reused for checkpoint in rerun)
    assert all(Path(checkpoint.path).exists() for checkpoint in first_run)
    assert [s.path for s in run_stages(spark, STAGES, tables, output_dir)] == [
        s.path for s in rerun
    ]


def test_different_inputs_get_separate_checkpoints_even_if_empty(
    spark, corpus_of, tmp_path
):
    *_, populated = run_stages(spark, STAGES, corpus_of(13), str(tmp_path))
    *_, empty = run_stages(spark, STAGES, corpus_of(0), str(tmp_path))
    assert not empty.reused and empty.docs.isEmpty()
    assert empty.docs.schema == populated.docs.schema


def test_checkpoints_are_not_reused_for_changed_settings_or_data(
    spark, corpus_of, tmp_path
):
    tables = corpus_of(3)

    def run(settings):
        (checkpoint,) = run_stages(spark, STAGES[:1], tables, str(tmp_path), settings)
        return checkpoint.reused, set(index_by_doc_id(checkpoint.docs))

    assert [run("a"), run("b"), run("a")] == [
        (False, {0, 2}),
        (False, {0, 2}),
        (True, {0, 2}),
    ]
    corpora.write(Path(tables), {"documents": [{"doc_id": 4}]})
    assert run("a") == (False, {4})
