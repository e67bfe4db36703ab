"""Tests for preference pair formatting. All conversations are synthetic."""

from starmill.llm.preferences import ChatTemplate, format_preferences

MINIMAL_TEMPLATE = ChatTemplate(
    header="%s:", footer="$", separator="|", trained_roles=("a",), missing_role="?"
)


def create_turns_df(spark, chosen: list[tuple], rejected: list[tuple]):
    rows = (
        [(True, *row) for row in chosen]
        + [(False, *row) for row in rejected]
        + [(None, 1, 0, "u", "lost")]
    )
    df = spark.createDataFrame(
        rows, "preferred boolean, conv_id bigint, turn int, role string, text string"
    )
    return df.selectExpr("*", "'clash' AS page", "'clash' AS fork", "'clash' AS chosen")


def make_turn_rows(conv_id: int, *messages: str) -> list[tuple]:
    return [
        (conv_id, turn, *message.split(":")) for turn, message in enumerate(messages)
    ]


def get_trained_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_replies(spark):
    prompt_messages = ("s:be kind", "u:hi", "a:hello", "u:2+2?")
    chosen = [
        *make_turn_rows(1, *prompt_messages, "a:4 😀", "u:sure?", "a:yes"),
        *make_turn_rows(2, "u:same", "a:same"),
        *make_turn_rows(3, "u:more", "a:ok", "a:then"),
        *make_turn_rows(4, "a:x"),
        *[
            (5, 0, None, None),
            (5, 0, None, None),
            (5, 1, "a", "z"),
            (5, 1, "a", "y"),
            (5, None, "a", "last"),
        ],
        (None, 0, "u", "lost"),
    ]
    rejected = [
        *make_turn_rows(1, *prompt_messages, "a:5", "u:sure?"),
        *make_turn_rows(2, "u:same", "a:same"),
        *make_turn_rows(3, "u:more", "a:ok"),
        *make_turn_rows(4, "u:x"),
        *[(5, 0, None, ""), (5, 1, "a", "z")],
        *make_turn_rows(6, "a:" + "long " * 100_000),
    ]
    pairs = (
        format_preferences(create_turns_df(spark, chosen, rejected), MINIMAL_TEMPLATE)
        .orderBy("conv_id", "page")
        .collect()
    )
    assert [
        (row.conv_id, row.prompt, row.chosen, row.rejected[:30], row.usable)
        for row in pairs
    ] == [
        (
            1,
            "s:be kind$|u:hi$|a:hello$|u:2+2?$|",
            "a:4 😀$|u:sure?$|a:yes$|",
            "a:5$|u:sure?$|",
            True,
        ),
        (2, "u:same$|a:same$|", "", "", False),
        (3, "u:more$|a:ok$|", "a:then$|", "", False),
        (4, "", "a:x$|", "u:x$|", False),
        (5, "?:$|", "a:y$|a:z$|", "a:z$|", True),
        (5, "", "a:last$|", "", True),
        (6, "", "", "a:long long long long long lon", False),
    ]
    assert (
        get_trained_spans(pairs[0], "chosen"),
        get_trained_spans(pairs[0], "rejected"),
    ) == (["4 😀$", "yes$"], ["5$"])
    assert (pairs[0].prompt_turns, pairs[0].chosen_turns, pairs[0].rejected_turns) == (
        4,
        3,
        2,
    )
    assert get_trained_spans(pairs[-1], "rejected") == ["long " * 100_000 + "$"]


def test_concatenated_pages_reconstruct_long_conversation(spark):
    chosen = [
        (1, turn, "assistant" if turn % 2 else "user", f"m{turn}") for turn in range(50)
    ]
    rejected = [*chosen[:23], (1, 23, "assistant", "no")]
    pairs_df = format_preferences(
        create_turns_df(spark, chosen, rejected), page_turns=8
    )
    pages = pairs_df.orderBy("page").collect()
    rendered = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in chosen
    ]
    assert len(pages) == 7
    assert "".join(page.prompt for page in pages) == "".join(rendered[:23])
    assert "".join(page.chosen for page in pages) == "".join(rendered[23:])
    assert [span for page in pages for span in get_trained_spans(page, "chosen")] == [
        f"m{n}<|im_end|>" for n in range(23, 50, 2)
    ]
    assert "Python" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def test_splits_skewed_turn_without_losing_messages(spark):
    prompt_rows = [(1, 0, "u", f"m{i}") for i in range(500)]
    turns_df = create_turns_df(
        spark, [*prompt_rows, (1, 1, "a", "yes")], [*prompt_rows, (1, 1, "a", "no")]
    )
    parts = (
        format_preferences(turns_df, MINIMAL_TEMPLATE, page_turns=8)
        .orderBy("page", "part")
        .collect()
    )
    assert max(part.prompt_turns for part in parts) < 40
    assert sorted("".join(part.prompt for part in parts).split("|")[:-1]) == sorted(
        f"u:m{n}$" for n in range(500)
    )
    assert [
        "".join(part[side] for part in parts) for side in ("chosen", "rejected")
    ] == ["a:yes$|", "a:no$|"]
    assert all(part.usable for part in parts)


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(create_turns_df(spark, [], []).limit(0)).collect() == []
