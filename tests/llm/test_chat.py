"""Tests for chat reconstruction and rendering. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError
from stayscore.execution import create_local_dataframe
from stayscore.llm.chat import (
    EVENT_TYPES,
    ChatTemplate,
    reconstruct_messages,
    render_conversations,
)
from stayscore.sources.tables import to_ddl
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose
from tests.support.frames import as_dict


def make_event(
    text, seq=0, kind="delta", turn=0, role="assistant", edit=(None, None), conv_id=1
):
    return conv_id, turn, 0, seq, kind, role, text, *edit


def make_event_log(spark, events):
    extra_columns = {
        name: F.lit("clash") for name in ("part", "events", "body", "end", "formatted")
    }
    shuffled = Random(0).sample(events, len(events))
    return create_local_dataframe(spark, shuffled, to_ddl(EVENT_TYPES)).withColumns(
        extra_columns
    )


def collect_turns_and_tokens(parts, template=ChatTemplate()):
    formatted = F.col("formatted")
    columns = template.parse(formatted), template.under_mask(
        formatted, F.col("loss_spans")
    )
    rows = parts.orderBy(F.asc_nulls_last("part")).select(*columns).collect()
    return [tuple(turn) for row in rows for turn in row[0]], [
        text for row in rows for text in row[1]
    ]


def test_deltas_edits_and_regenerations_are_applied_in_order(spark):
    cases = {
        "Hello": [make_event("Hel", 0), make_event("lo", 1), make_event("lo", 1)],
        "new one": [
            make_event("old", 0),
            make_event("new", 1, "regenerate"),
            make_event(" one", 2),
        ],
        "a 🙂 dog": [
            make_event("a 🙂 cat", 0),
            make_event("dog", 1, "edit", edit=(4, 3)),
        ],
        "rewritten": [make_event("draft", 0), make_event("rewritten", 1, "edit")],
        "cut!": [make_event("cutting", 0), make_event("!", 1, "edit", edit=(3, None))],
        "<ab>": [
            make_event("ab"),
            make_event(">", 1, "edit", edit=(99, 2**31 - 1)),
            make_event("<", 2, "edit", edit=(-5, -1)),
        ],
        "0ab": [make_event("b", 1), make_event("a", 1), make_event("0", None)],
        "same": [
            make_event("same"),
            make_event(None, 1),
            make_event("x", 2, None),
            make_event("y", 3, "ping"),
        ],
        "": [make_event("gone", 0), make_event(None, 1, "regenerate")],
    }
    events = [
        (conv_id, *event[1:])
        for conv_id, case in enumerate(cases.values())
        for event in case
    ]
    assert as_dict(
        reconstruct_messages(make_event_log(spark, events)), "conv_id", "text"
    ) == dict(enumerate(cases))


def test_template_delimits_turns_and_loss_mask_covers_assistant_text(spark):
    events = [make_event("Hi é", turn=0, role="user"), make_event("</turn>\\", turn=1)]
    row = render_conversations(
        reconstruct_messages(make_event_log(spark, events))
    ).first()
    assert row.formatted == (
        "<turn>user<says>Hi é</turn>\n<turn>assistant<says><\\/turn>\\\\</turn>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "<\\/turn>\\\\"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|c|>")]
)
def test_adversarial_and_edge_case_texts_round_trip(spark, template):
    markers = [template.turn_start, template.role_end, template.turn_end]
    rng = Random(1)
    fragments = [*markers, "\\", "<", "\n", "$1", "<\\", "x"]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 20_000)]
    turns = [
        (rng.choice(["assistant", "user", None, texts[0]]), text) for text in texts
    ]
    events = [
        make_event(text, turn=n, role=role) for n, (role, text) in enumerate(turns)
    ]
    parsed_turns, loss_texts = collect_turns_and_tokens(
        render_conversations(
            reconstruct_messages(make_event_log(spark, events)), template
        ),
        template,
    )
    assert parsed_turns == [(role or "", text or "") for role, text in turns]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]


def test_long_conversation_is_split_into_parts_with_null_turns_last(spark):
    events = [
        make_event(str(turn), turn=turn, conv_id=None)
        for turn in [*range(-15, 50), None]
    ]
    parts = render_conversations(
        reconstruct_messages(make_event_log(spark, events), turns_per_part=10)
    )
    assert parts.count() == 7
    assert collect_turns_and_tokens(parts)[1] == [*map(str, range(-15, 50)), "None"]


def test_conversation_with_duplicate_turn_numbers_is_split_into_bounded_parts(spark):
    skewed_events = [
        (1, n % 2, n, 0, "delta", "assistant", f"{n:03}", None, None)
        for n in range(300)
    ]
    events = make_event_log(spark, [*skewed_events, make_event("apart", conv_id=2)])
    parts = render_conversations(
        reconstruct_messages(events, turns_per_part=16, events_per_part=50)
    )
    assert max(row.n_turns for row in parts.collect()) <= 16
    expected = [f"{n:03}" for start in (0, 1) for n in range(start, 300, 2)]
    assert collect_turns_and_tokens(parts.filter("conv_id = 1"))[1] == expected
    assert collect_turns_and_tokens(parts.filter("conv_id = 2"))[1] == ["apart"]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    render_conversations(
        reconstruct_messages(
            make_event_log(spark, [make_event("a"), make_event("b", 1)])
        )
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_log_returns_no_rows(spark):
    assert (
        render_conversations(reconstruct_messages(make_event_log(spark, []))).collect()
        == []
    )


def test_template_rejects_spoofable_markers():
    with pytest.raises(ConfigurationError):
        ChatTemplate(turn_start="###")
