"""Formatted conversations read back exactly.  All chat turns here are made up for the test."""

import random

from pyspark.sql import functions as F

from flowlens.llm.chat import END, PART_TYPE, START, conversation_digests, format_conversations, read_turns

PIECES = ["<", "|", "\\", "start|>", "<|start|>", "<|text|>", "<|end|>", "<|next|>", "</s>", "[INST]", "[/INST]",
          "<<SYS>>", "s>", "a", "é😀", "\n", " ", "$1"]


def test_any_text_reads_back(spark):
    rng = random.Random(3)
    text = lambda: "".join(rng.choices(PIECES, k=rng.randrange(9)))
    talks = [[(text(), [text() for _ in range(rng.randrange(4))]) for _ in range(rng.randrange(1, 6))]
             for _ in range(400)]
    rows = [(i, turn, role, [("text", t, None, None, None, None, None) for t in parts])
            for i, turns in enumerate(talks) for turn, (role, parts) in enumerate(turns)]
    df = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {PART_TYPE}")
    found = format_conversations(df).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"))
    for row in found.collect():
        turns = talks[row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == [(role, "".join(parts)) for role, parts in turns]
        assert row.formatted.count(START) == row.formatted.count(END) == len(turns)


def test_attachments_keep_their_place(spark):
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None),
             ("text", " and hear ", None, None, None, None, None), ("audio", None, "b.wav", None, None, 2.01, None),
             ("document", None, "c.pdf", None, None, None, 3), ("image", None, "d.png", None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None), (None, None, None, [])],
                               f"conv_id long, turn int, role string, parts {PART_TYPE}")
    row = format_conversations(df).where("conv_id = 1").first()
    assert row.formatted == ("<|start|>user<|text|>See <|image|> and hear <|audio|><|document|><|image|><|end|>"
                             "<|start|>assistant<|text|><|end|>")
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 6), ("audio", "b.wav", 51), ("document", "c.pdf", 3072), ("image", "d.png", 1)]
    assert row.attachment_tokens == 3130
    assert "".join(s.text for s in row.segments) == row.formatted


def test_attachment_types_forge_no_control_string(spark):
    parts = [(kind, None, "a", None, None, None, None) for kind in ("end", "start", "text|", "IMAGE", "image")]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {PART_TYPE}")
    row = format_conversations(df).select("formatted", read_turns(F.col("formatted")).alias("turns")).first()
    assert row.formatted == "<|start|>user<|text|>" + "<|other|>" * 4 + "<|image|><|end|>" and len(row.turns) == 1


def test_digests(spark):
    rows = [(1, 1, "assistant", "yes", "x"), (1, 0, "user", None, "x"), (1, 2, "assistant", "</s>", "x"),
            (2, 0, None, "y" * 100_000, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, parts string")
    one, two = conversation_digests(df).orderBy("conv_id").collect()
    assert (one.n_turns, one.loss_chars, two.loss_chars) == (3, 7, 0)
    sha = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert one.loss_sha256 == sha("yes</s>") and one.turns_sha256 == sha("user\n\nassistant\nyes\nassistant\n</s>\n")
    assert conversation_digests(df.limit(0)).count() == 0
