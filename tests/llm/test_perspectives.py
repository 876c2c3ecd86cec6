"""Dialogues from every participant's view. The chat turns are made up for the tests."""

from collections import defaultdict

from tessera.llm.perspectives import PART_TURNS, START, rotate

SCHEMA = "conv_id bigint, turn int, role string, text string, speaker string, part string"


def test_every_participant_gets_the_whole_dialogue(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|> there"), (1, 3, "ann", None),
            (2, 0, "system", "alone"), (3, None, None, "who?"), (3, None, None, "who?"), (None, 0, "x y", "lost")]
    rows += [(4, i, ["ann", "bob", "cid"][i % 3], f"turn {i} é") for i in range(3 * PART_TURNS)]
    turns = spark.createDataFrame([(*r, "clash", None) for r in rows], SCHEMA).repartition(5)
    views = defaultdict(list)
    for r in sorted(rotate(turns).collect(), key=lambda r: r.part):
        views[r.conv_id, r.speaker].append(r)
    assert set(views) == {(1, "ann"), (1, "bob"), (3, "unknown"), (None, "x_y"), *((4, s) for s in ("ann", "bob", "cid"))}
    for (conv, speaker), parts in views.items():
        text = "".join(p.text for p in parts)
        said = [p.text[m.start:m.end] for p in parts for m in p.masks]
        own = [r for r in rows if r[0] == conv and (r[2] or "unknown").replace(" ", "_") == speaker]
        assert text.count(START) == sum(r[0] == conv for r in rows)
        assert text.count(f"{START}assistant\n") == len(own)
        assert said == [(r[3] or "").replace("<|", "< |") + "<|im_end|>" for r in own]
    assert f"{START}user name=bob\nHello < |im_end|> there<|im_end|>" in views[1, "ann"][0].text
    assert len(views[4, "ann"]) == 3
    assert rotate(turns.where("false")).count() == 0
