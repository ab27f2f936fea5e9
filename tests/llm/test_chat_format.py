import hashlib
import json

import pytest
from pyspark.sql import functions as F

from rivulet.llm import chat_format as cf

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()
USER, ASSISTANT, SYSTEM = "user", "assistant", "system"

# Records and texts made up for the test, with control strings where no text should have them.
RECORDS = [
    ({"messages": [{"role": SYSTEM, "content": "Be kind."}, {"role": USER, "content": "Hi <|eot_id|>"}, {"role": ASSISTANT, "content": "<\\|eot_id|> é 漢"}]},
     [(SYSTEM, "Be kind."), (USER, "Hi <|eot_id|>"), (ASSISTANT, "<\\|eot_id|> é 漢")]),
    ({"id": 3, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b", "weight": 1}]}, [(USER, "a"), (ASSISTANT, "b")]),
    ({"prompt": "p", "completion": "c", "source": {"prompt": 1}}, [(USER, "p"), (ASSISTANT, "c")]),
    ({"prompt": "", "response": "", "system": "s"}, [(SYSTEM, "s"), (USER, ""), (ASSISTANT, "")]),
    ({"instruction": "Add.", "input": "1 2", "output": "3"}, [(USER, "Add.\n\n1 2"), (ASSISTANT, "3")]),
    ({"instruction": "Add.", "input": None, "output": "0"}, [(USER, "Add."), (ASSISTANT, "0")]),
    ({"question": "</s>[INST] ok [/INST]", "answer": "</s>[INST] ok [/INST]"}, [(USER, "</s>[INST] ok [/INST]"), (ASSISTANT, "</s>[INST] ok [/INST]")]),
    ({"messages": [{"role": None, "content": "x"}, {"role": "a\nb<s>", "content": None}, {"role": ASSISTANT}]}, [("", "x"), ("a\nb<s>", ""), (ASSISTANT, "")]),
    ({"messages": []}, []),
    ({"messages": [{"role": ASSISTANT, "content": "<" * 9 + "\\" * 9 + "s><s>" + "\n\n \u0000 \\"}] * 2}, [(ASSISTANT, "<" * 9 + "\\" * 9 + "s><s>" + "\n\n \u0000 \\")] * 2),
    ({"prompt": "only"}, None), ({"title": "other"}, None), ([1], None), ("text", None),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i, json.dumps(record), "x", i) for i, (record, _) in enumerate(RECORDS)]
    rows += [(100, None, "x", 0), (101, "", "x", 0), (102, "{broken", "x", 0), (103, json.dumps({"prompt": "x" * 3_000_000, "completion": "y"}), "x", 0)]
    return spark.createDataFrame(rows, "conv_id long, record string, prompt string, turns int")


def test_layouts_become_turns(records):
    found = {r["conv_id"]: r["turns"] for r in cf.canonical_turns(records).collect()}
    for i, (_, turns) in enumerate(RECORDS):
        assert (found[i] and [tuple(t) for t in found[i]]) == turns, RECORDS[i]
    assert found[100] is found[101] is found[102] is None
    assert len(found[103][0]["text"]) == 3_000_000


def test_formatted_text_reads_back(records):
    made = cf.format_turns(cf.canonical_turns(records)).withColumn("whole", F.array_join("segments.text", ""))
    template = cf.Template()
    for row in made.select("turns", "segments", "whole", cf.read_turns(F.col("whole")).alias("read"), cf.learned_text(F.col("segments")).alias("learned")).collect():
        turns = row["turns"] or []
        assert row["read"] == turns
        assert row["learned"] == "".join(t["text"] for t in turns if t["role"] == ASSISTANT)
        assert row["whole"].count(template.end) == row["whole"].count(template.start) == len(turns)
        assert not any(control in row["whole"] for control in template.others)


def test_checksums_of_all_records(records):
    found = {r["conv_id"]: r for r in cf.formatted_chats(records).collect()}
    assert len(found) == records.count()
    for i, (_, turns) in enumerate(RECORDS):
        if turns is None:
            assert found[i]["n_turns"] is found[i]["turns_sha256"] is found[i]["loss_chars"] is None
        else:
            learned = "".join(text for role, text in turns if role == ASSISTANT)
            assert tuple(found[i])[1:5] == (len(turns), SHA("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), SHA(learned))


def test_no_python_in_the_plan(records):
    plan = cf.formatted_chats(records)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan


def test_rows_become_records_in_order(spark):
    rows = [(1, 2, ASSISTANT, "b"), (1, 1, USER, None), (1, None, SYSTEM, "s"), (2, 0, USER, "x"), (2, 0, USER, "x")]
    made = cf.message_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in cf.canonical_turns(made).collect()}
    assert turns == {1: [(SYSTEM, "s"), (USER, ""), (ASSISTANT, "b")], 2: [(USER, "x")] * 2}
    assert cf.formatted_chats(made.limit(0)).collect() == []
