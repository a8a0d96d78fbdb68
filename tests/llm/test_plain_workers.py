"""The corpus jobs run on Python workers that cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

RUN = """
import sys, tempfile
sys.path.insert(0, {library!r})
from skirmish.llm import jobs
from skirmish.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, checkpoint_dir=tempfile.mkdtemp())

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({{"found": [importlib.util.find_spec("skirmish") is not None]}})

assert not any(r.found for r in spark.range(1).mapInArrow(importable, "found boolean").collect())
for name in {names!r}:
    print(name, getattr(jobs, name)(spark, {data!r}).count())
"""


def test_workers_need_no_package(small_dir, tmp_path):
    names = ["encoded_documents", "token_file_index", "document_token_counts"]
    library = str(Path(__file__).parents[2])
    code = RUN.format(library=library, names=names, data=small_dir)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    counts = dict(line.split() for line in done.stdout.splitlines() if line.split(" ")[0] in names)
    assert len(counts) == 3 and len(set(counts.values())) == 1
