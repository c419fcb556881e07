"""Chat formatting and token counts; all texts are made up for the test."""

import numpy as np
import pytest

from squadlake.llm import chat
from squadlake.llm.token_counts import count_tokens


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", "\\l <s> \\\\b[/INST]", "<</s>>[[INST]]", "a\nb\\"])
def test_control_strings_round_trip(text):
    turns = [("user", text), ("assistant", text), ("", "x")]
    done = chat.render(turns, chat.marked_turns)
    assert chat.read_turns(done.text) == turns and not done.rewrites_history
    assert [chat.unescape(done.text[a:b]) for a, b in done.spans] == [text, text, "x"]


def test_templates_that_rewrite_history_are_marked():
    def only_last_in_full(turns):
        return "".join(f"{role}:{text if k == len(turns) - 1 else text[:1]};" for k, (role, text) in enumerate(turns))

    done = chat.render([("user", "hello"), ("assistant", "there")], only_last_in_full)
    assert done.rewrites_history and not done.spans


def test_chats_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, 0, None, "x"), (2, None, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_chats(df).collect()}
    assert chat.read_turns(found[1]["formatted"]) == [("user", ""), ("assistant", "b"), ("assistant", "b")]
    assert [found[1]["formatted"][s["start"] : s["end"]] for s in found[1]["loss_spans"]] == ["b", "b"]
    assert chat.read_turns(found[None]["formatted"]) == [("", "x")] and len(found[2]["loss_spans"]) == 1


@pytest.mark.parametrize("block_tokens", [1, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block_tokens):
    rng = np.random.default_rng(3)
    sizes = {"a.bin": [5, 0, 40, 1, 0], "deep/b.bin": rng.integers(0, 30, 20).tolist(), "empty.bin": []}
    for name, counts in sizes.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        tokens = np.concatenate([np.zeros(0, "<u2"), *[np.append(rng.integers(1, 9, n), 0) for n in counts]]).astype("<u2")
        # The last document of one file has no end.
        (tmp_path / name).write_bytes((tokens[:-1] if name == "deep/b.bin" and counts[-1] else tokens).tobytes())
    found = {}
    for r in count_tokens(spark, str(tmp_path), 0, block_tokens=block_tokens).collect():
        found.setdefault(r["path"].split(tmp_path.name + "/")[1], {})[r["index"]] = r["n_tokens"]
    assert found == {name: dict(enumerate(counts)) for name, counts in sizes.items() if counts}
