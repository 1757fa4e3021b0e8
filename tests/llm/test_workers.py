"""Operators run where workers can't import the package on their own. The texts and keys are made up for the test."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

PROGRAM = """
import os, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
from rentflow.llm import conversation_repair, fingerprints, lexical_search, license_scan, packing, piece_codec, secret_scan, token_counts
docs = spark.createDataFrame([(1, "Released under the MIT license. token = abcdef0123456789"), (2, "other words")], "doc_id long, text string")
words, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
turns = docs.selectExpr("doc_id as conv_id", "0L as turn", "'user' as role", "text")
found = [
    license_scan.find_licenses(docs), secret_scan.find_secrets(docs), secret_scan.redact_secrets(docs), piece_codec.encode_pieces(docs, pieces),
    token_counts.count_tokens(docs, words), fingerprints.fingerprint_edits(docs), packing.pack(packing.token_pieces(docs, words)),
    lexical_search.search_documents(docs, docs.selectExpr("doc_id as item_id", "text")), conversation_repair.plan_repairs(turns),
]
print("rows", *[frame.count() for frame in found])
"""


def test_operators_run_from_another_folder(tmp_path):
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", PROGRAM, str(Path(__file__).resolve().parents[2])], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.stdout.splitlines()[-1:] == ["rows 1 2 2 2 2 2 2 2 2"], done.stderr[-3000:]
