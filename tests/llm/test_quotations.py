"""Tests for linking replies to quoted messages and ordering threads. Messages are synthetic."""

import random

from earshot.llm.quotations import link_quotations, build_transcripts
from tests.llm.support import LONG_TEXT, generate_text, table, with_conflicting_columns
from tests.support import rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation_df(spark, texts):
    return table(
        spark,
        MESSAGES_SCHEMA,
        ((1, turn, "user", text) for turn, text in enumerate(texts)),
    )


def test_links_and_strips_nested_and_rewrapped_quotes(spark):
    code_message = "Try this:\n```\n>>> oven.heat(200)\n```"
    texts = [
        "How long does rye bread bake? Mine stays wet\ninside.",
        "On Monday, Tovi wrote:\r\n> how long does RYE\r\n> bread bake?\r\n\r\nAbout an hour.",
        "> Mine stays wet\nLet it rest.",
        "> > How long does rye bread bake?\n> About an hour.\nThanks!",
        ">> Let it rest.\n> A message that was lost.\nFor how long?",
        "> Words of a poet.\nLovely.",
        code_message,
    ]
    linked_df = link_quotations(make_conversation_df(spark, texts))
    assert rows(
        linked_df, "position", "turn", "parent_turn", "depth", "quote_level", "text"
    ) == [
        (0, 0, None, 0, None, texts[0]),
        (1, 1, 0, 1, 1, "About an hour."),
        (2, 3, 1, 2, 1, "Thanks!"),
        (3, 2, 0, 1, 1, "Let it rest."),
        (4, 4, 2, 2, 2, "For how long?"),
        (5, 5, None, 0, None, "Lovely."),
        (6, 6, None, 0, None, code_message),
    ]


def test_selects_parent_with_largest_overlap_when_text_is_repeated(spark, any_size):
    # Synthetic conversations: one with a repeated footer, one sampled from a small sentence pool.
    rng, footer = random.Random(4), "f" * 300
    sentence_pool = [letter * rng.randrange(5, 40) for letter in "abcdefgh"]
    conversations = [
        [
            ([], ["yes", footer]),
            ([], ["why"]),
            ([], ["no", footer]),
            (["no", footer], ["fine"]),
        ],
        [
            [rng.sample(sentence_pool, rng.randint(1, 5)) for _ in range(2)]
            for _ in range(90)
        ],
    ]
    records, expected = [], []
    for conv_id, turns in enumerate(conversations):
        for turn, (quote, body) in enumerate(turns):
            records.append(
                (conv_id, turn, "user", f"> {'. '.join(quote)}\n{'. '.join(body)}")
            )
            overlaps = (
                len("".join(set(quote) & set(prev_body)))
                for _, prev_body in turns[:turn]
            )
            max_overlap, parent = max(zip(overlaps, range(turn)), default=(0, None))
            has_parent = max_overlap > 0 and max_overlap >= 0.25 * len("".join(quote))
            expected.append((conv_id, turn, parent if has_parent else None))
    linked_df = link_quotations(table(spark, MESSAGES_SCHEMA, records))
    assert expected[3] == (0, 3, 2)
    assert sorted(rows(linked_df, "conv_id", "turn", "parent_turn")) == expected


def test_orders_deep_and_wide_thread_depth_first_across_parts(spark, any_size):
    rng, num_turns = random.Random(8), 60
    parents = [
        None,
        *(rng.choice([0, turn - 1, turn - 1]) for turn in range(1, num_turns)),
    ]
    quotes = [
        "" if parent is None else f"> {generate_text(8, parent)}\n"
        for parent in parents
    ]

    def walk(turn, depth):
        yield turn, depth
        for reply in (reply for reply, parent in enumerate(parents) if parent == turn):
            yield from walk(reply, depth + 1)

    linked_df = link_quotations(
        make_conversation_df(
            spark, (quote + generate_text(8, n) for n, quote in enumerate(quotes))
        )
    )
    parts = build_transcripts(linked_df, messages_per_part=25).orderBy("part").collect()
    assert [part.n_messages for part in parts] == [25, 25, 10]
    assert [(m.turn, m.depth) for part in parts for m in part.messages] == list(
        walk(0, 0)
    )


def test_orders_conversations_requiring_different_iteration_counts(spark):
    sizes = [1, 2, 3, 4, 5, 8, 9]
    keys = [(size, turn) for size in sizes for turn in range(size)]
    records = [
        (size, turn, "user", f"> Point {turn}\nPoint {turn + 1}") for size, turn in keys
    ]
    linked_df = link_quotations(table(spark, MESSAGES_SCHEMA, records))
    assert rows(linked_df, "conv_id", "turn", "position", "depth") == [
        (s, t, t, t) for s, t in keys
    ]


def test_handles_edge_case_messages(spark):
    records = [
        (1, 0, "user", "> Said later.\nSaid first."),
        (1, 1, None, "Said later."),
        (1, 1, None, "Said later."),
        (1, None, "user", "> Said first.\nUndated."),
        (2, 0, "user", "> Said first.\nElsewhere."),
        (2, 1, "user", None),
        (2, 1, "assistant", ""),
        (None, 0, "user", f"{LONG_TEXT}\nThe end."),
        (None, 1, "user", "> The end."),
    ]
    linked_df = link_quotations(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, records))
    )
    ordered_messages = linked_df.orderBy("conv_id", "position").collect()
    assert [
        (m.position, m.parent_turn, m.copies, m.text) for m in ordered_messages
    ] == [
        (0, None, 1, records[-2][-1]),
        (1, 0, 1, ""),
        (0, None, 1, "Said first."),
        (1, 0, 1, "Undated."),
        (2, None, 2, "Said later."),
        (0, None, 1, "Elsewhere."),
        (1, None, 1, ""),
        (2, None, 1, ""),
    ]
    assert (
        build_transcripts(link_quotations(make_conversation_df(spark, []))).collect()
        == []
    )
