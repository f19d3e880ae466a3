"""What tasks run must work on workers that have PySpark and its dependencies, but not this package."""

import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from ridestats.llm import katz_model, near_duplicates, ranked_search, token_counts, whitening, words

TEXTS = ["Some made-up words, some more words and then some", "", "two words"]

RUN = """
import pickle, sys
import pyarrow as pa
function, arguments = pickle.load(open(sys.argv[1], "rb"))
result = function(*arguments)
list(result) if hasattr(result, "__next__") else result
assert not any(name.startswith("ridestats") for name in sys.modules)
"""


def _batch(**columns):
    return pa.record_batch(columns)


TASKS = {
    "word hashes": lambda: (words.hashed_words, (pa.array(TEXTS, pa.large_string()),)),
    "word counts": lambda: (katz_model._count_words, (iter([_batch(text=TEXTS)]),)),
    "term counts": lambda: (ranked_search._count_terms({b"words"}), (iter([_batch(doc_id=[1, 2, 3], text=TEXTS)]),)),
    "sums": lambda: (whitening._add_up(None), (iter([_batch(v=[[1.0, 2.0]])]),)),
    "token counts": lambda: (lambda text: token_counts.PrefixCounter({"▁": 0.0, "a": -1.0}).steps(text), ("a a",)),
    "shingles": lambda: (near_duplicates.words.windows, (words.hashed_words(pa.array(TEXTS, pa.large_string())), 5)),
}


@pytest.mark.parametrize("name", TASKS)
def test_tasks_run_without_the_package(tmp_path, name):
    function, arguments = TASKS[name]()
    arguments = tuple(list(a) if hasattr(a, "__next__") else a for a in arguments)
    path = tmp_path / "task"
    path.write_bytes(cloudpickle.dumps((function, arguments)))
    done = subprocess.run([sys.executable, "-I", "-c", RUN, str(path)], cwd=tmp_path, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
