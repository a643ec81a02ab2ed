"""Run every job on tables that combine many edge cases. The malformed texts are synthetic test data."""

from collections import Counter
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import quality, queries
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_prose
from tests.support import check_jobs_concurrently

INVALID_UTF8 = [
    b"\xff\xfe" * 40,
    b"cut off \xe2\x80",
    b"\xc2",
    b"\x80\x80 starts in the middle",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *INVALID_UTF8,
    "x" * 20_000,
    *(generate_prose(seed, 80) for seed in range(20)),
    *[generate_prose(99, 80)] * 20,
]
ROWS = [
    *enumerate(TEXTS, start=-3),
    (None, generate_prose(50, 80)),
    (None, None),
    (2**63 - 1, "last"),
    (-(2**63), "first"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def cycle_values(*values):
        return [value for value, _ in zip(cycle(values), ROWS)]

    ids, contents = zip(*ROWS)
    texts = pa.array(contents, pa.binary()).view(pa.string())
    sources = cycle_values("hot", None, "hot", "", "é")
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": sources,
            "n_chars": cycle_values(None, 1),
        },
        "pages": {
            "page_id": ids,
            "html": texts,
            "url": cycle_values("https://example.com/a b", None, "", "\r\n"),
        },
        "labels": {"doc_id": ids, "toxic": cycle_values(0, 0, None, 1, 7)},
    }
    conflicting_columns = {
        name.upper(): cycle_values("mine", None)
        for name in CONFLICTING_COLUMN_NAMES
        if name != "toxic"
    }
    corpus_folder = tmp_path_factory.mktemp("rough_corpus")
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | conflicting_columns), corpus_folder / f"{name}.parquet"
        )
    return str(corpus_folder)


def test_every_job_accounts_for_every_row(spark, folder, as_if_large, subtests):
    def check_job(job):
        result = job(spark, folder).toArrow()
        expected = (
            quality.RULES.keys()
            if job is queries.quality_ablations
            else [doc_id for doc_id, _ in ROWS]
        )
        assert Counter(result.column(0).to_pylist()) == Counter(expected)

    check_jobs_concurrently(subtests, queries.JOBS, check_job)
