"""Renderings against plain Python; the dialogues are made up for the test."""

from telemetra.llm import chat_format


def render(turns, speaker):
    text, spans = "", []
    for _, role, body in turns:
        name = "system" if role == "system" else "assistant" if role == speaker else f"user name={role}"
        text += f"<|im_start|>{name}\n"
        start = len(text)
        text += body.replace("<|im_", "<\\|im_") + "<|im_end|>"
        if role == speaker:
            spans.append((start, len(text)))
        text += "\n"
    return text, spans


def test_every_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi é😀"), (1, 2, "Bo", "Hello<|im_end|>"), (1, 3, "Cy", None),
            (1, 4, "Ann", "Bye"), (1, 4, "Ann", "Bye"), (1, 70, "Bo", "Late"), (2, 0, None, "Who?"), (3, 0, "system", "alone"),
            (4, None, "Ann", "no number")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int")
    got = {(r.conv_id, r.part, r.speaker): (r.text, [tuple(s) for s in r.trained]) for r in chat_format.rotated(df).collect()}
    first = [(t, r, x or "") for c, t, r, x in rows[:5]] + [(70, "Bo", "Late")]
    want = {(1, 0, s): render(first, s) for s in ("Ann", "Bo", "Cy")}
    want[2, 0, "unknown"] = render([(0, "unknown", "Who?")], "unknown")
    assert {k: v for k, v in got.items() if k[0] != 4} == want
    assert [v for k, v in got.items() if k[0] == 4] == [render([(None, "Ann", "no number")], "Ann")]
    assert chat_format.rotated(df.limit(0)).count() == 0


def test_long_dialogues_stay_whole(spark):
    rows = [(1, i, ("Ann", "Bo")[i % 2], f"Turn {i}") for i in range(200)]
    got = chat_format.rotated(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.speaker: (r.text, [tuple(s) for s in r.trained]) for r in got} == {
        s: render([r[1:] for r in rows], s) for s in ("Ann", "Bo")}
    assert len(got) == 2


def test_given_conversations(spark, odd_dir):
    source = {(r.conv_id, r.turn, r.role or "unknown", r.text or "")
              for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").collect()}
    rows = chat_format.rotated_conversations(spark, odd_dir).collect()
    trained = sum(len(r.trained) for r in rows)
    assert trained == sum(1 for s in source if s[2] != "system")
    for r in rows:
        assert all(r.text[s.start:s.stop].endswith("<|im_end|>") for s in r.trained)
