"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page, so they share an
occurrence vector and form an equivalence class. A class is valid if its tokens keep their order and
its instances nest with those of the other classes. The valid classes make up the template. The gaps
between their tokens are slots, and the slot with most of a host's prose holds the article.

Pages are parsed once, and duplicate articles count once. All per-host statistics are computed by
aggregation, so even a large host is distributed across all tasks. A class is joined only to the layouts
(sets of elements) that contain it, so the template data attached to a page does not grow with its host.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.html_tokens import TokenKind, TokenisedPage, tokenise
from spokecast.llm.page_slots import FilledPage, ClassMember
from spokecast.llm.runtime import (
    cast_to_long,
    flatten_list_array,
    concat_ranges,
    split_batches_by_size,
    sanitize_text,
)
from spokecast.session import distribute_library, stored

MIN_PAGES = 3
MIN_VALID_SHARE = 0.9

# Broadcast lookup tables with up to this many entries in total, at about 64 bytes each.
_BROADCAST_ENTRIES = 500_000
_PAGES_PER_STEP = 256
# Pages with the same layout are duplicates if their longest text blocks, covering this fraction of their prose, match.
_DUPLICATE_SHARE = 0.9
_LAYOUT_KEYS = ["host", "layout"]

_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "tokens": pa.list_(pa.int64()),
        "kinds": pa.list_(pa.int8()),
        "sizes": pa.list_(pa.int32()),
        "elements": pa.list_(pa.int64()),
        "article": pa.int64(),
        "text": pa.string(),
    }
)
_TEMPLATE_STATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "token": pa.int64(),
        "ordinal": pa.int32(),
        "pages": pa.int64(),
        "amount": pa.float64(),
        "wins": pa.int64(),
    }
)
# Sentinel ordinal for rows that count the pages on which a class is valid. Slot ordinals are non-negative.
_VALIDITY_ORDINAL = -1


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for every row, with the article's blocks in page order joined by newlines.

    The article spans its first block to its last. Only elements marked up as boilerplate are dropped within it,
    and repeated records such as comments after it. The main slot is never excluded because of its name.

    A null or empty ``html`` yields an empty text. Pages without a parseable ``url`` are grouped as one host. A page
    that fills none of its host's article slots, such as a host's only page, falls back to its own markup and
    prose. Ties between slots go to the first. Duplicate rows and duplicate pages each get their text, but count
    as one page of their host. Null ids are preserved, other columns are ignored, and empty input yields
    no rows. There is no limit on page length.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and the full ``html``.
        min_pages: The minimum number of distinct pages that a class must occur on.
    """
    parsed_df = parse_pages(pages)
    deduplicated_df = deduplicate_pages(parsed_df)
    members_df = stored(
        find_equivalence_classes(deduplicated_df, min_pages), "page-classes"
    )
    layouts_df = stored(_classes_by_layout(parsed_df, members_df), "page-layouts")

    stats_input_df = _with_members(
        deduplicated_df.select(*_LAYOUT_KEYS, "tokens", "kinds", "sizes"),
        members_df,
        layouts_df,
    )
    grouped_stats = stats_input_df.mapInArrow(
        _collect_template_stats, from_arrow_schema(_TEMPLATE_STATS_SCHEMA)
    ).groupBy("host", "token", "ordinal")
    stats_df = grouped_stats.agg(
        F.expr("sum(amount) / sum(pages) AS mean"),
        F.expr("2 * sum(wins) > sum(pages) AS is_main"),
    )
    stats_col = F.collect_list(F.struct("ordinal", "mean", "is_main")).alias("findings")
    templates_df = members_df.join(
        stats_df.groupBy("host", "token").agg(stats_col), ["host", "token"], "left"
    )

    matched_df = _with_members(
        parsed_df.drop("elements", "article", "page"),
        stored(templates_df, "page-templates"),
        layouts_df,
    )
    return matched_df.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and materialise each page's tokens and text, adding its ``host``, ``layout`` and a surrogate ``page`` key."""
    distribute_library(pages.sparkSession)
    input_df = pages.select(
        cast_to_long("page_id"), F.col("url").cast("string"), sanitize_text("html")
    )
    parsed_df = input_df.mapInArrow(
        _parse_batches, from_arrow_schema(_PARSED_SCHEMA)
    ).withColumn("page", F.monotonically_increasing_id())
    return stored(parsed_df, "page-tokens").withColumns(
        {"host": _url_host(), "layout": F.xxhash64("elements")}
    )


def deduplicate_pages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate parsed pages by host, layout and article, keeping the page with the lowest token hash."""
    keyed_df = parsed_df.withColumn("article", F.xxhash64(*_LAYOUT_KEYS, "article"))
    groups_df = keyed_df.groupBy("article").agg(
        F.expr("min_by(page, xxhash64(tokens)) first"), F.count("*").alias("copies")
    )
    duplicates_df = stored(groups_df.where("copies > 1"), "page-copies")
    return _join_lookup_table(
        keyed_df, duplicates_df, ["article"], duplicates_df.count()
    ).where("first IS NULL OR first = page")


def find_equivalence_classes(parsed_df: DataFrame, min_pages: int) -> DataFrame:
    """Return the ``ClassMember`` fields for each ``host`` and ``token`` that belongs to an equivalence class.

    An occurrence vector has one entry per page, so vectors are compared by the XOR of their entries' hashes.
    """
    page_tokens_df = parsed_df.select("host", "page", "tokens")
    counts_df = page_tokens_df.mapInArrow(
        _count_tokens, "host string, page long, token long, count int, first int"
    )
    token_stats_df = counts_df.groupBy("host", "token").agg(
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
        F.sum("first").alias("position"),
        (F.min("count") == F.max("count")).alias("fixed"),
    )
    class_window = Window.partitionBy("host", "pages", "vector")
    ordered_window = class_window.orderBy("position", "token")
    members_df = token_stats_df.where(F.col("pages") >= min_pages).withColumns(
        {
            "leader": F.first("token").over(ordered_window),
            "place": F.row_number().over(ordered_window) - 1,
            "size": F.count("*").over(class_window),
        }
    )
    return members_df.where("size > 1").select("host", "token", *ClassMember._fields)


def find_invalid_classes(
    tokens: list[int], members: dict[int, ClassMember]
) -> set[int]:
    """Return the classes that are out of order on a page or do not nest with a more frequent class.

    Classes that repeat a fixed number of times, such as a layout's table cells, skip the nesting check:
    their instances are distinct roles within the enclosing class, so they cannot cross it.
    """
    page_members = [members[token] for token in tokens if token in members]
    invalid_classes = set()
    expected_position = defaultdict(int)
    for member in page_members:
        if member.place != expected_position[member.leader]:
            invalid_classes.add(member.leader)
        expected_position[member.leader] = (member.place + 1) % member.size

    stack, occurrences = [], Counter(page_members)
    for member in page_members:
        if member.leader in invalid_classes or member.fixed and occurrences[member] > 1:
            continue
        if member.place == 0:
            stack.append(member)
        while (innermost := stack[-1]).leader != member.leader:
            if (
                innermost.leader not in invalid_classes
                and innermost.pages > member.pages
            ):
                invalid_classes.add(member.leader)
                break
            invalid_classes.add(stack.pop().leader)
        if member.leader not in invalid_classes and member.place == member.size - 1:
            stack.pop()
    return invalid_classes


def _url_host() -> Column:
    return F.coalesce(
        F.lower(F.regexp_extract("url", r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)),
        F.lit(""),
    )


def _classes_by_layout(parsed_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return, per ``host`` and ``layout``, the ``leader`` of each class that contains one of the layout's elements."""
    elements_df = (
        parsed_df.select(*_LAYOUT_KEYS, "elements")
        .distinct()
        .withColumn("token", F.explode("elements"))
    )
    return (
        elements_df.join(members_df, ["host", "token"])
        .select(*_LAYOUT_KEYS, "leader")
        .distinct()
    )


def _with_members(
    pages: DataFrame, members_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Add a ``members`` column that lists the members of the classes in each page's layout."""
    members_col = F.collect_list(F.struct(*members_df.drop("host").columns)).alias(
        "members"
    )
    lookup_df = stored(
        members_df.join(layouts_df, ["host", "leader"])
        .groupBy(_LAYOUT_KEYS)
        .agg(members_col),
        "page-templates",
    )
    return _join_lookup_table(
        pages,
        lookup_df,
        _LAYOUT_KEYS,
        lookup_df.agg(F.sum(F.size("members"))).first()[0] or 0,
    )


def _join_lookup_table(
    pages: DataFrame, table: DataFrame, keys: list[str], entries: int
) -> DataFrame:
    """Left-join a materialised lookup table: broadcast it if small, else use a sort-merge join so Spark can split skew."""
    return pages.join(
        F.broadcast(table) if entries <= _BROADCAST_ENTRIES else table.hint("merge"),
        keys,
        "left",
    )


def _article_fingerprint(page: TokenisedPage) -> int:
    """Compute a fingerprint that is equal for pages whose longest text blocks match."""
    blocks = zip(map(len, page.texts), page.tokens, page.kinds)
    prose_blocks = sorted(
        ((size, token) for size, token, kind in blocks if kind == TokenKind.PROSE),
        reverse=True,
    )
    remaining = _DUPLICATE_SHARE * sum(size for size, _ in prose_blocks)
    fingerprint = 0
    for size, token in prose_blocks:
        if remaining > 0:
            remaining = remaining - size
            fingerprint = fingerprint + token
    return fingerprint % 2**63


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "html"):
        pages = [tokenise(html) for html in batch["html"].to_pylist()]
        columns = {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "tokens": [page.tokens for page in pages],
            "kinds": [page.kinds for page in pages],
            "sizes": [list(map(len, page.texts)) for page in pages],
            "elements": [
                sorted(
                    {
                        t
                        for t, kind in zip(page.tokens, page.kinds)
                        if kind < TokenKind.END
                    }
                )
                for page in pages
            ],
            "article": list(map(_article_fingerprint, pages)),
            "text": ["".join(page.texts) for page in pages],
        }
        yield pa.record_batch(columns, schema=_PARSED_SCHEMA)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count and first position of each token on each page."""
    for batch in batches:
        tokens, lengths = flatten_list_array(batch["tokens"])
        row_idx = np.arange(batch.num_rows)
        exploded = pa.table(
            {
                "row": np.repeat(row_idx, lengths),
                "token": tokens,
                "at": concat_ranges(0 * row_idx, lengths),
            }
        )
        counts = exploded.group_by(["row", "token"], use_threads=False).aggregate(
            [("at", "count"), ("at", "min")]
        )
        columns = [batch[name].take(counts["row"]) for name in ("host", "page")]
        columns += [
            counts["token"],
            counts["at_count"].cast(pa.int32()),
            counts["at_min"].cast(pa.int32()),
        ]
        yield from pa.table(
            columns, ["host", "page", "token", "count", "first"]
        ).to_batches()


def _group_pages_by_template(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[dict], Iterator[dict]]]:
    """Yield each template's entries, converted to Python only once, with the pages in the batch that use it."""
    indices_by_layout = defaultdict(list)
    for row_idx, layout in enumerate(
        zip(*(batch[name].to_pylist() for name in _LAYOUT_KEYS))
    ):
        indices_by_layout[layout].append(row_idx)
    pages = batch.drop_columns(["members"])
    for indices in indices_by_layout.values():
        chunks = (
            pages.take(indices[start : start + _PAGES_PER_STEP])
            for start in range(0, len(indices), _PAGES_PER_STEP)
        )
        yield batch["members"][indices[0]].as_py() or [], (
            page for chunk in chunks for page in chunk.to_pylist()
        )


def _index_members_by_token(entries: list[dict]) -> dict[int, ClassMember]:
    return {
        entry["token"]: ClassMember(*(entry[name] for name in ClassMember._fields))
        for entry in entries
    }


def _exclude_classes(
    members: dict[int, ClassMember], classes: set[int]
) -> dict[int, ClassMember]:
    return (
        {
            token: member
            for token, member in members.items()
            if member.leader not in classes
        }
        if classes
        else members
    )


def _collect_template_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate per host each class's valid page count, each slot's prose length, and how often the slot ranks first."""
    for batch in batches:
        page_counts, totals, top_slot_counts = Counter(), Counter(), Counter()
        for entries, template_pages in _group_pages_by_template(batch):
            members = _index_members_by_token(entries)
            leaders = {member.leader for member in members.values()}
            for page in template_pages:
                invalid_classes = find_invalid_classes(page["tokens"], members)
                validity = {
                    (leader, _VALIDITY_ORDINAL): leader not in invalid_classes
                    for leader in leaders.intersection(page["tokens"])
                }
                prose = FilledPage(
                    page, _exclude_classes(members, invalid_classes)
                ).prose_in_template()
                for key, amount in (validity | prose).items():
                    page_counts[page["host"], *key] += 1
                    totals[page["host"], *key] += amount
                if any(prose.values()):
                    top_slot_counts[page["host"], *max(prose, key=prose.get)] += 1
        rows = [
            dict(
                zip(
                    _TEMPLATE_STATS_SCHEMA.names,
                    (*key, page_counts[key], totals[key], top_slot_counts[key]),
                )
            )
            for key in page_counts
        ]
        yield pa.RecordBatch.from_pylist(rows, _TEMPLATE_STATS_SCHEMA)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [_PARSED_SCHEMA.field(name) for name in ("page_id", "url", "text")]
    )
    for batch in batches:
        for entries, pages in _group_pages_by_template(batch):
            stats_by_key = {
                (entry["token"], stats["ordinal"]): stats
                for entry in entries
                for stats in entry["findings"] or ()
            }
            means = {key: stats["mean"] for key, stats in stats_by_key.items()}
            main_slots = {
                key for key, stats in stats_by_key.items() if stats["is_main"]
            }
            invalid_classes = {
                key[0]
                for key, mean in means.items()
                if key[1] == _VALIDITY_ORDINAL and mean < MIN_VALID_SHARE
            }
            template = _exclude_classes(
                _index_members_by_token(entries), invalid_classes
            )
            rows = [
                page | {"text": FilledPage(page, template).main_text(means, main_slots)}
                for page in pages
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)
