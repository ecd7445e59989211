"""Task retries, such as those after an executor loss, do not change results."""

from smeltery.llm.language_model.model import train_language_model
from smeltery.llm.queries import build_piece_table, read_table
from smeltery.llm.repeated_spans import remove_repeated_spans
from tests.comparison import collect_sorted
from tests.test_retries import inject_task_failures


def test_block_shuffles_and_row_numbering_are_deterministic_under_retries(
    spark, sample_dir, tmp_path
):
    def compute_results(corpus, run_name):
        scores_df = train_language_model(corpus, str(tmp_path / run_name)).score(corpus)
        return [
            collect_sorted(df)
            for df in (
                scores_df,
                remove_repeated_spans(corpus),
                build_piece_table(corpus),
            )
        ]

    documents_df = read_table(spark, sample_dir, "documents").repartition(2, "doc_id")
    assert compute_results(
        inject_task_failures(documents_df), "retried"
    ) == compute_results(documents_df, "smooth")
