"""Extract the main text of web pages using per-host voting on container paths.

Scoring a page in isolation is unreliable: an article may be shorter than its comments. Pages on the
same host share templates, so each page scores its containers and votes for the best one's path.
Spark aggregates the votes by host, and a second pass extracts each page using the winning paths.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from weirline.frames import materialize
from weirline.llm.html_page import Block, Container, Page, parse_page
from weirline.llm.rows import broadcast_if_small, map_slices
from weirline.llm.url_filter import extract_host

MIN_VOTES = 2

# A page's top container must outscore a unanimous winner by about this factor to override it.
_CONSENSUS_BONUS = 30

# A container with identical text on at least this many pages is treated as template boilerplate.
MIN_STATIC_TEXT_PAGES = 5

# Scores are halved at each ancestor level, which favors the innermost container around the text.
# A plain div with a single block is effectively a paragraph, so it decays less.
_DECAY, _PARAGRAPH_DECAY = 0.5, 0.9
_TITLE_BONUS = 1.5
_BOILERPLATE_PENALTY = 0.01

_VOTE_SCHEMA = pa.schema(
    dict(
        host=pa.string(),
        salt=pa.int64(),
        path=pa.string(),
        vote=pa.bool_(),
        digest=pa.int64(),
    )
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and container ``path``.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. It is empty if ``html`` is null or has no article.
    Pages with no host or no host consensus fall back to their own scores. Every input row,
    including duplicates, produces one output row and one vote.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        "html",
        extract_host(col("url")).alias("host"),
    )
    # Salt the join key to avoid host skew. A collision only adds paths the page does not contain.
    pages = pages.withColumn("salt", xxhash64("page_id", "url", "html"))
    votes = materialize(compute_path_votes(pages))
    consensus = materialize(
        _get_page_consensus(votes, materialize(aggregate_path_votes(votes)))
    )
    row_bytes = (
        octet_length(concat_ws(" ", "host", map_keys("winners"), "fixtures")) + 1024
    )

    def extract_batch(batch: pa.RecordBatch) -> dict:
        columns = (batch[name].to_pylist() for name in ("html", "winners", "fixtures"))
        results = (
            extract_page(
                parse_page(html or ""), dict(winners or ()), set(static_paths or ())
            )
            for html, winners, static_paths in zip(*columns)
        )
        texts, paths = (pa.array(column, pa.string()) for column in zip(*results))
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "path": paths,
        }

    extracted = map_slices(
        pages.join(broadcast_if_small(consensus, row_bytes), ["host", "salt"], "left"),
        extract_batch,
        "page_id long, url string, text string, path string",
        "html",
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path")


def compute_path_votes(pages: DataFrame) -> DataFrame:
    """Return one row per page and ``path``, with a ``vote`` flag and a ``digest`` of its text."""

    def compute_batch_votes(batch: pa.RecordBatch) -> dict:
        rows = zip(*(batch[name].to_pylist() for name in ("host", "salt", "html")))
        votes = [
            (*key, *vote)
            for *key, html in rows
            for vote in _compute_page_votes(parse_page(html))
        ]
        return dict(
            zip(_VOTE_SCHEMA.names, pa.array(votes, pa.struct(_VOTE_SCHEMA)).flatten())
        )

    valid_pages = pages.filter((col("host") != "") & col("html").isNotNull())
    schema = "host string, salt long, path string, vote boolean, digest long"
    return map_slices(
        valid_pages.select("host", "salt", "html"), compute_batch_votes, schema, "html"
    )


def aggregate_path_votes(votes: DataFrame) -> DataFrame:
    """Return each host's winning (``wins``) and static (``is_fixed``) paths with their ``share``.

    ``share`` is the fraction of pages that voted for a path among those where it is a candidate.
    A path wins with a share of at least 0.5 and at least ``MIN_VOTES`` votes.
    """
    n_votes = count_if("vote")
    n_pages = count("digest")
    by_path = votes.dropna(subset="digest").groupBy("host", "path")
    return by_path.agg(
        (n_votes / n_pages).alias("share"),
        ((n_votes >= MIN_VOTES) & (2 * n_votes >= n_pages)).alias("wins"),
        (
            (n_pages >= MIN_STATIC_TEXT_PAGES) & (F.min("digest") == F.max("digest"))
        ).alias("is_fixed"),
    ).filter("wins or is_fixed")


def extract_page(
    page: Page, winners: Mapping[str, float], static_paths: Collection[str] = ()
) -> tuple[str, str | None]:
    """Return the best container's text and path, heavily boosting ``winners`` by vote share."""
    for container in page.containers[1:]:
        if container.frame is not container:
            container.frame = (
                container if container.path in static_paths else container.parent.frame
            )
    scores = score_containers(page)
    if not scores:
        return "", None
    best = max(
        scores,
        key=lambda c: scores[c] * (1 + _CONSENSUS_BONUS * winners.get(c.path, 0)),
    )
    matches = [container for container in scores if container.path == best.path]
    # Siblings with the same class continue the article. Siblings with no class may be unrelated.
    selected = matches if "." in best.path.rpartition("/")[2] else [best]
    indices = {
        idx for container in selected for idx in _get_content_blocks(page, container)
    }
    indices = sorted(indices.union(_find_preceding_title(page, best, indices)))
    return "\n".join(page.blocks[idx].text for idx in indices), best.path


def score_containers(page: Page) -> dict[Container, float]:
    """Score candidate containers by non-link text, decayed by depth and weighted by markup hints.

    Inside boilerplate, only containers with a title or a content hint are candidates.
    """
    text_scores, with_title = Counter(), set()
    for block in page.blocks:
        text_scores[block.container] += max(0, len(block.text) - 2 * block.link_chars)
        with_title.update([block.container] * block.is_title)
    with_direct_text = set(+text_scores)
    for container in reversed(page.containers[1:]):
        if container.frame is not container:
            is_paragraph = len(container.blocks) == 1 and container.path.endswith(
                "/div"
            )
            decay = _PARAGRAPH_DECAY if is_paragraph else _DECAY
            # Skip the decay when parts of the same text are nested only due to missing end tags.
            is_continuation = container.runs_on and container.parent in with_direct_text
            text_scores[container.parent] += (
                1 if is_continuation else decay
            ) * text_scores[container]

    def is_candidate(container: Container) -> bool:
        has_content_hint = container.hint > 1 or container in with_title
        return container.frame is None or (
            has_content_hint and container.frame is not container
        )

    return {
        container: text_scores[container]
        * container.hint
        * (_TITLE_BONUS if container in with_title else 1)
        * (_BOILERPLATE_PENALTY if container.frame else 1)
        for container in page.containers
        if text_scores[container] > 0 and is_candidate(container)
    }


def _get_page_consensus(votes: DataFrame, path_stats: DataFrame) -> DataFrame:
    """Collect each page's winning paths (``winners``) and static paths (``fixtures``).

    Only the page's own paths are included, so row size does not grow with the host's path count.
    """
    # If even the article text never varies, the pages are duplicates and cannot reveal a template.
    varying_hosts = path_stats.filter("wins and not is_fixed").select(
        "host", lit(True).alias("varies")
    )
    varying_hosts = broadcast_if_small(
        materialize(varying_hosts.distinct()), octet_length("host") + 64
    )
    path_stats = broadcast_if_small(
        path_stats, octet_length(concat("host", "path")) + 64
    )
    page_paths = votes.join(path_stats, ["host", "path"]).join(
        varying_hosts, "host", "left"
    )
    winner = when(col("wins"), struct("path", "share"))
    static_path = when(col("is_fixed") & col("varies"), col("path"))
    return page_paths.groupBy("host", "salt").agg(
        map_from_entries(collect_set(winner)).alias("winners"),
        collect_set(static_path).alias("fixtures"),
    )


def _compute_page_votes(page: Page) -> list[tuple[str, bool, int | None]]:
    """Return ``(path, vote, text digest)`` for each path. Only candidates have a digest.

    Boilerplate containers are excluded. Other non-candidate paths are kept because they may still
    be static at the host level.
    """
    scores = score_containers(page)
    prefix_sums = [
        0,
        *accumulate(xxh32_intdigest(block.text.encode()) for block in page.blocks),
    ]
    digests = Counter()
    for container in scores:
        digests[container.path] += (
            prefix_sums[container.blocks.stop] - prefix_sums[container.blocks.start]
        )
    best = max(scores, key=scores.get, default=None)
    paths = dict.fromkeys(c.path for c in page.containers if c.frame is not c)
    return [
        (path, path in digests and path == best.path, digests.get(path))
        for path in paths
    ]


def _get_content_blocks(page: Page, container: Container) -> list[int]:
    """Return a container's block indices, excluding nested boilerplate and link lists."""
    indices = [
        idx
        for idx in container.blocks
        if page.blocks[idx].container.frame is container.frame
    ]
    text_scores = Counter()
    for block in map(page.blocks.__getitem__, indices):
        text_scores[block.container] += len(block.text) - 2 * block.link_chars

    def is_content(block: Block) -> bool:
        if block.container is not container:
            return block.is_title or text_scores[block.container] > 0
        # Unstructured pages mix menus and text in the root container, so filter by link density.
        return container.parent is not None or 2 * block.link_chars < len(block.text)

    return [idx for idx in indices if is_content(page.blocks[idx])]


def _find_preceding_title(
    page: Page, container: Container, indices: Collection[int]
) -> list[int]:
    """Find the nearest preceding title block in the parent container, if the article has none."""
    if container.parent is None or any(page.blocks[idx].is_title for idx in indices):
        return []
    preceding = range(container.parent.blocks.start, container.blocks.start)
    titles = (idx for idx in preceding if page.blocks[idx].is_title)
    return [
        idx for idx in titles if page.blocks[idx].container.frame is container.frame
    ][-1:]
