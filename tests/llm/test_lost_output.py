"""The operators that shuffle give the same rows when Spark has to compute those shuffles again."""

from forkline.llm import queries
from forkline.llm.corpus import read_table
from tests.comparison import collect_sorted_tuples
from tests.failures import losing_shuffle_output


def chat_report(spark, folder):
    return queries.chat_round_trip(read_table(spark, folder, "conversations"))


REPORTS = [
    queries.near_duplicate_groups,
    queries.secret_report,
    queries.near_passage_report,
    queries.exact_repeat_report,
    queries.packed_pieces,
    queries.quality_report,
    queries.token_file_index,
    chat_report,
]


def test_results_survive_lost_shuffle_output(spark, small_dir):
    def results():
        return {
            report.__name__: collect_sorted_tuples(report(spark, small_dir))
            for report in REPORTS
        }

    undisturbed = results()
    with losing_shuffle_output(spark):
        assert results() == undisturbed
