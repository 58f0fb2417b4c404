from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparison import get_physical_plan


@pytest.fixture
def prose() -> Callable[[int], str]:
    """Return a function that generates a new text of `n_words` random words on each call."""
    rng = random.Random(5)

    def generate_word() -> str:
        return "".join(rng.choices("ghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))

    return lambda n_words: " ".join(generate_word() for _ in range(n_words))


@pytest.fixture
def corpus(frame) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a multi-partition corpus from (id, text) rows, with a default source."""

    def build_corpus(rows: list[tuple]) -> DataFrame:
        return frame(
            "doc_id long, text string, source string",
            [(*row, "site")[:3] for row in rows],
        ).repartition(3)

    return build_corpus


@pytest.fixture
def odd_texts(prose) -> list[tuple]:
    """Return edge cases: null, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    duplicate_text = prose(70)
    long_text = prose(30_000)
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, "x"),
        (904, duplicate_text),
        (904, duplicate_text),
        (905, prose(60)),
        (905, prose(60)),
        (906, long_text),
        (907, "\N{GRINNING FACE}\0İ\u00a0\u2028 " * 30),
        (None, long_text[5_000:6_000]),
        (None, None),
    ]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to storage during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def stored(data_dir) -> Callable[..., list[tuple]]:
    """Return a function that reads the given columns of a corpus table as tuples."""

    def read_columns(table_name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(
                    f"{data_dir}/{table_name}.parquet", columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_columns
