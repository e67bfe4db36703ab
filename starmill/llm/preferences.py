"""Preference pairs for training chat models: one prompt, two completions, and the spans to learn from.

Only built-in functions are used. The common prefix is found from the messages' hashes, so their texts are
shuffled just once. A conversation is rendered in pages, so that even a huge one is never gathered in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.documents import text_or_empty
from starmill.llm.storage import store, store_uncompressed
from starmill.operators.joins import lookup_join

_MAX_TURN = 2**63 - 1
_PAGE_KEYS = ["conv_id", "page"]


@dataclass(frozen=True)
class ChatTemplate:
    """A message is its `header` with the role filled in, its text, the `footer` and the `separator`.

    The loss covers the text and footer of the messages of `trained_roles`. The default is ChatML.
    """

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, message: Column) -> Column:
        header = format_string(self.header, message["role"])
        return concat(header, message["text"], lit(self.footer + self.separator))

    def mask(self, messages: Column) -> Column:
        """The spans that the loss covers, once the array of messages is rendered."""

        def add(so_far: Column, message: Column) -> Column:
            length = so_far["length"] + F.length(self.render(message))
            end = length - len(self.separator)
            span = struct(
                (end - F.length(message["text"]) - len(self.footer)).alias("start"),
                end.alias("end"),
            )
            spans = when(
                message["role"].isin(*self.trained_roles),
                array_append(so_far["spans"], span),
            )
            return struct(
                length.alias("length"), spans.otherwise(so_far["spans"]).alias("spans")
            )

        nothing = struct(lit(0), array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(messages, nothing, add)["spans"]


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1024
) -> DataFrame:
    """Render the two versions of each conversation in a table of `conv_id`, `preferred`, `turn`, `role` and `text`.

    The turns before the first number at which the versions differ become the `prompt`, and the others the
    `chosen` and `rejected` completions. `chosen_mask` and `rejected_mask` list the character spans to learn
    from, counted from 0 with the end exclusive. `prompt_turns`, `chosen_turns` and `rejected_turns` count
    messages. A pair is `usable` if both its completions have something to learn from, which identical or
    one-sided conversations have not.

    There is one row per `conv_id` and `page`, a run of `page_turns` turn numbers. Only a page that is crowded by
    repeated turn numbers has more than one `part`. In the order of page and part, the rows join up to the whole.

    Repeated rows count once, and different messages with one turn number all stay, in a fixed order. A null turn
    comes last and a null text is empty. A row without `conv_id` or `preferred` belongs to no version. Texts of
    any length are rendered whole, other columns play no part, and an empty table gives no rows.
    """
    messages = turns.filter("conv_id IS NOT NULL AND preferred IS NOT NULL").select(
        "conv_id",
        "preferred",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit(template.missing_role)).alias("role"),
        text_or_empty().alias("text"),
    )
    messages = messages.withColumn("page", expr(f"turn DIV {page_turns:d}"))
    pages = _collect_page_messages(
        messages, _summarize_pages(messages, template), page_turns
    )

    def after_fork(message: Column) -> Column:
        return coalesce(message["turn"] >= col("fork"), lit(False))

    completions = {
        side: F.filter(f"{side}_messages", after_fork)
        for side in ("chosen", "rejected")
    }
    parts = {
        "prompt": F.filter("chosen_messages", lambda message: ~after_fork(message))
    } | completions
    return pages.select(
        *_PAGE_KEYS,
        "part",
        *(
            array_join(transform(own, template.render), "").alias(name)
            for name, own in parts.items()
        ),
        *(
            template.mask(own).alias(f"{name}_mask")
            for name, own in completions.items()
        ),
        *(size(own).alias(f"{name}_turns") for name, own in parts.items()),
        "usable",
    )


def _summarize_pages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Per page: its distinct `messages`, the turn at which its conversation forks, and whether that is `usable`."""
    trained = col("role").isin(*template.trained_roles)
    preferred = col("preferred")
    turn = col("turn")
    pages = store(
        messages.groupBy(*_PAGE_KEYS, "turn", "role", xxhash64("text"))
        .agg(
            bool_or(preferred).alias("in_chosen"),
            bool_or(~preferred).alias("in_rejected"),
        )
        .groupBy(*_PAGE_KEYS)
        .agg(
            count("*").alias("messages"),
            F.min(when(col("in_chosen") != col("in_rejected"), turn)).alias("fork"),
            F.max(when(trained & col("in_chosen"), turn)).alias("last_chosen"),
            F.max(when(trained & col("in_rejected"), turn)).alias("last_rejected"),
        )
    )
    usable = expr(
        "(max(last_chosen) >= min(fork) AND max(last_rejected) >= min(fork)) IS TRUE"
    )
    forks = store_uncompressed(
        pages.groupBy("conv_id").agg(
            F.min("fork").alias("fork"), usable.alias("usable")
        )
    )
    return store(lookup_join(pages.select(*_PAGE_KEYS, "messages"), forks, "conv_id"))


def _collect_page_messages(
    messages: DataFrame, outline: DataFrame, page_turns: int
) -> DataFrame:
    """Per page and part, both versions' sorted messages. The outline travels with them, which saves a join."""
    outline = outline.withColumn(
        "shares", ceil(col("messages") / (2 * page_turns))
    ).drop("messages")
    part = expr(
        f"coalesce(turn % {page_turns:d} * shares + pmod(xxhash64(role, text), shares), 0)"
    )

    def version(belongs: Column) -> Column:
        return sort_array(collect_set(when(belongs, struct("turn", "role", "text"))))

    return (
        lookup_join(messages, store(outline.filter("shares > 1")), _PAGE_KEYS)
        .unionByName(outline.filter("shares = 1"), allowMissingColumns=True)
        .groupBy(*_PAGE_KEYS, part.alias("part"))
        .agg(
            version(col("preferred")).alias("chosen_messages"),
            version(~col("preferred")).alias("rejected_messages"),
            *(F.max(name).alias(name) for name in ("fork", "usable")),
        )
    )
