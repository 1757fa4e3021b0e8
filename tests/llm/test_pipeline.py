"""The corpus pipeline from tables to pieces. All texts and keys are made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline

from rentflow.llm import piece_codec

ITEM = "Which of the seven grey geese was first to cross the frozen lake on the morning after the storm?"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels, items):
    spark.createDataFrame([(k, text, "en", "s", len(text or "")) for k, text in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(9)
    words = [a + b for a in ("ha", "to", "ri", "mel", "su", "ven") for b in ("na", "lo", "ter", "ka", "ding")]
    good = [" ".join(pick.choice(words) for _ in range(60)) + "." for _ in range(80)]
    bad = [" ".join(pick.choice(["$$$", "###", "!!", "@@"]) for _ in range(60)) for _ in range(80)]
    docs = list(enumerate([*good, *bad]))
    labels = [(k, int(k < 80), 0) for k in range(160) if k % 2]
    docs += [(200, good[0]), (201, f"{good[1][:200]} {ITEM} {good[2][:200]}"), (202, f"{' '.join(reversed(good[3].split()))} password = abcdefgh12345678"), (203, good[5] + " " + good[6])]
    write(spark, tmp_path, docs, labels, [(1, ITEM)])
    rows = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Gone are poor documents, the copy and the one with the test item.
    assert rows.keys() == {*range(80), 202, 203}
    codec = piece_codec.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert codec.decode(rows[7]["pieces"]) == good[7] and all(row["restored"] for row in rows.values())
    assert "abcdefgh12345678" not in codec.decode(rows[202]["pieces"])


def test_empty_tables_give_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
