import random
import subprocess
import sys
from pathlib import Path

from tests.llm.corpus import prose

# Simulate a worker in a subprocess so that other tests don't affect the memory measurement.
WORKER_SCRIPT = """
import sys
import pyarrow as pa
from spindlecast.llm import passages

def resident_mb():
    return int(open("/proc/self/status").read().split("RssAnon:")[1].split()[0]) / 1024

batch = pa.record_batch({"doc_id": range(300), "text": [sys.stdin.read()] * 300})
before, survivors = resident_mb(), []
for _ in passages._compact_windows(passages._Rule(50, 5, 0.8, 5), [batch] * 3):
    survivors.append(bytearray(100_000))
print(resident_mb() - before)
"""


def test_worker_releases_memory_after_task_completes():
    text = prose(random.Random(0), 2000)
    repo_root = Path(__file__).parents[2]
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], input=text.encode(), cwd=repo_root
    )
    assert float(retained_mb) < 15
