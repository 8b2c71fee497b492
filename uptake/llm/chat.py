"""Conversations as training windows of a token budget, with a mask of the text to learn from.

A window is a run of whole turns that the prefix sums of their tokens fit into
the budget. It starts with the conversation's system turn and with as many of
the turns before it as the history budget holds. What is repeated this way is
masked, so each assistant turn is a target exactly once.

A turn is written `<|role|>ROLE<|text|>TEXT<|end|>`. Where a role or text itself
has `<`, any number of backslashes and `|`, one more backslash is put in, which
reading takes out again. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = r"regexp_replace({0}, '<(\\\\*)\\|', '<\\\\$1|')"
_UNESCAPE = r"regexp_replace({0}, '<\\\\(\\\\*)\\|', '<$1|')"


def _tokens(text: str) -> str:
    """Estimated tokens of a turn: one for each four characters, and four for its marks."""
    return f"(4 + length({text}) div 4)"


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """(conv_id, window, formatted, repeated, loss) from rows (conv_id, turn, role, text).

    `repeated` is the number of turns at the start of `formatted` that an earlier
    window has; `loss` lists (start, length) of the characters to learn from, from
    1. Turns are ordered by turn, then role and text; nulls read as empty and a
    null turn comes first. A turn above the budget gets a window of its own; a
    repeated system turn comes on top of the budget.
    Other columns are not read.
    """
    room = budget - history
    whole = turns.selectExpr("conv_id", "struct(coalesce(turn, -9223372036854775808) as turn, coalesce(role, '') as role, coalesce(text, '') as text) as t")
    whole = whole.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    whole = whole.selectExpr(
        "conv_id",
        "turns",
        # Tokens before each turn, and after the last.
        f"aggregate(turns, array(0L), (sums, t) -> array_append(sums, element_at(sums, -1) + {_tokens('t.text')})) as sums",
        "coalesce(turns[0].role = 'system', false) as has_system",
    )
    # A window begins with the turn that no longer fits into the one before.
    starts = whole.selectExpr(
        "*",
        f"aggregate(sequence(1, size(turns)), array(0), (starts, n) -> if(sums[n] - sums[element_at(starts, -1)] > {room} and n - 1 > element_at(starts, -1), array_append(starts, n - 1), starts)) as starts",
    )
    spans = starts.selectExpr("*", "posexplode(starts) as (window, start)").selectExpr(
        "conv_id", "window", "turns", "start", "has_system", "coalesce(get(starts, window + 1), size(turns)) as stop",
        f"size(filter(slice(sums, 1, start), s -> sums[start] - s <= {history})) as before",
    )
    # The system turn may be part of the history already.
    chosen = spans.selectExpr(
        "conv_id", "window",
        "if(has_system and start - before > 0, slice(turns, 1, 1), slice(turns, 1, 0)) as system",
        "slice(turns, start - before + 1, before) as past",
        "slice(turns, start + 1, stop - start) as own",
    )
    written = chosen.selectExpr(
        "conv_id", "window", "size(system) + size(past) as repeated",
        f"""transform(concat(system, past, own), t -> struct(
            concat('<|role|>', {_ESCAPE.format('t.role')}, '<|text|>') as head, {_ESCAPE.format('t.text')} as body, t.role = 'assistant' as target)) as parts""",
    )
    return written.selectExpr(
        "conv_id", "window", "array_join(transform(parts, p -> concat(p.head, p.body, '<|end|>')), '') as formatted", "repeated",
        """filter(aggregate(parts, struct(1 as at, 0 as n, cast(array() as array<struct<start:int,length:int>>) as spans), (a, p) -> struct(
            a.at + length(p.head) + length(p.body) + 7 as at, a.n + 1 as n,
            if(p.target and a.n >= repeated, array_append(a.spans, struct(a.at + length(p.head) as start, length(p.body) as length)), a.spans) as spans)).spans, s -> s.length > 0) as loss""",
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from the formatted text.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars, loss_sha256 (all text to learn from) and formatted_chars.
    """
    read = windows.selectExpr(
        "conv_id", "window", "length(formatted) as chars",
        r"slice(split(formatted, '<\\|end\\|>'), repeated + 1, size(split(formatted, '<\\|end\\|>')) - 1 - repeated) as turns",
        f"array_join(transform(loss, s -> {_UNESCAPE.format('substring(formatted, s.start, s.length)')}), '') as learned",
    ).selectExpr(
        "conv_id", "chars", "size(turns) as n", "struct(window, learned) as learned",
        rf"""struct(window, array_join(transform(transform(turns, t -> split(substring(t, 9), '<\\|text\\|>')), t -> concat({_UNESCAPE.format('t[0]')}, '\n', {_UNESCAPE.format('t[1]')}, '\n')), '') as text) as text""",
    )
    joined = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.expr("array_join(transform(array_sort(collect_list(text)), t -> t.text), '')").alias("text"),
        F.expr("array_join(transform(array_sort(collect_list(learned)), t -> t.learned), '')").alias("learned"),
    )
    return joined.selectExpr(
        "conv_id", "n_turns", "sha2(text, 256) as turns_sha256", "cast(length(learned) as bigint) as loss_chars", "sha2(learned, 256) as loss_sha256", "formatted_chars"
    )
