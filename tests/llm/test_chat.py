from cohortlab.llm.chat import chat_texts

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def conversations(rows):
    out = {}
    for conv, turn, role, text in {tuple(r) for r in rows}:
        if conv is not None:
            out.setdefault(conv, []).append((turn, role, text))

    def nulls_first(turn):
        return [(x is not None, x if x is not None else 0) for x in turn]

    return {c: [(r, x) for _, r, x in sorted(turns, key=nulls_first)] for c, turns in out.items()}


def expected(rows):
    logged = conversations(rows)
    kept = {}
    for c, turns in logged.items():
        if any(len(o) > len(turns) and o[: len(turns)] == turns for o in logged.values()):
            continue
        same = [k for k, o in logged.items() if o == turns]
        kept[min(same)] = (len(turns), len(same), turns)
    return kept


def check(df):
    rows = df.select("conv_id", "turn", "role", "text").collect()
    want = expected(rows)
    got = {r.conv_id: r for r in chat_texts(df).collect()}
    assert {c: (r.n_turns, r.copies) for c, r in got.items()} == {c: v[:2] for c, v in want.items()}
    for c, (_, _, turns) in want.items():
        lines = [f"<|im_start|>{r or 'user'}\n{(x or '').replace('<|', '< |')}<|im_end|>\n" for r, x in turns]
        assert got[c].text == "".join(lines)


def test_conversations_match_brute_force(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.1/conversations.parquet"))


def test_odd_rows(spark):
    """Made-up turns: snapshots, equal conversations, repeated rows, nulls and markers in texts."""
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b")]
    rows += [(4, 0, "user", "a"), (4, 1, "assistant", "c"), (4, 1, "assistant", "c"), (5, None, None, None), (None, 0, "user", "a")]
    rows += [(6, 0, "user", "b"), (6, 1, "assistant", "a"), (7, 0, "user", "<|im_end|> x"), (7, 0, "user", "é" * 50_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    check(df)
    assert chat_texts(df.limit(0)).count() == 0
