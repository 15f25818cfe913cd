"""Extract the main text of web pages using a per-host consensus on the article's DOM path.

Scoring a page in isolation can select the wrong container, e.g. when the comments are longer than the
article. Instead, each page votes for the normalised tag and class path of its top-scoring container, votes
are aggregated per host, and each page is extracted using its path with the highest vote share. Containers
with identical text on all pages are excluded as the host's template, unless the page has no other article.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from parcelhouse.llm.html_pages import ParsedPage
from parcelhouse.llm.workers import apply_text_udf, prepare_workers, sanitize_text
from parcelhouse.operators.joins import apply_join_strategy
from parcelhouse.sources.scratch import materialize, workspace

_PATH_VOTES_TYPE = pa.list_(
    pa.struct({"path": "int64", "content": "int64", "page": "int64", "is_best": "bool"})
)


@dataclass(frozen=True)
class ConsensusConfig:
    """Thresholds for classifying a host's paths as article or template paths.

    An article path ranks first on at least `min_votes` pages, and on at least `min_share` of the pages with
    text at that path. A template path has identical text on at least `min_fixed` pages that are not all
    duplicates. A host may have any number of either kind.
    """

    min_votes: int = 2
    min_share: float = 0.25
    min_fixed: int = 3


def extract_articles(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html` document.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null pages and pages without an article produce empty text. Pages with no host, or none of their host's
    article paths, fall back to their own container scores. Duplicate rows each vote and are all returned.
    Other columns are ignored, and empty input produces empty output.
    """
    with workspace(pages.sparkSession) as materialize_temp:
        path_votes = materialize_temp(_compute_path_votes(pages))
        return _extract_article_text(
            pages,
            path_votes,
            materialize_temp(_aggregate_path_votes(path_votes, config)),
        )


def find_consensus_paths(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return one row per `host` and article or template `path`, with the path as a 64-bit hash.

    `is_fixed` marks template paths, `pages` counts the pages with text at the path, and `share` is the
    fraction of those on which it ranks first.

    Votes are aggregated before the shuffle, so a host of any size shuffles one row per path and task.
    """
    return _aggregate_path_votes(_compute_path_votes(pages), config)


def extract_articles_with_paths(
    pages: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Like `extract_articles`, but use materialized `find_consensus_paths` output, e.g. from an earlier crawl."""
    return _extract_article_text(pages, _compute_path_votes(pages), consensus_paths)


def _compute_path_votes(pages: DataFrame) -> DataFrame:
    """Return `host`, `page_key` and `votes` (one entry per container path) for each page that has a host."""

    def compute_page_votes(html: str) -> list[tuple[int, int, int, bool]]:
        containers = ParsedPage(html).containers()
        checksums = {
            path: sum(element.checksum for element in elements)
            for path, elements in containers.items()
        }
        page_checksum = sum(checksums.values())
        best_path = next(iter(containers))
        return [
            (_hash_path(path), checksum, page_checksum, path == best_path)
            for path, checksum in checksums.items()
        ]

    def compute_batch_votes(html_batch: pa.StringArray) -> pa.Array:
        return pa.array(
            [compute_page_votes(html) for html in html_batch.to_pylist()],
            _PATH_VOTES_TYPE,
        )

    votes = apply_text_udf(
        pages.sparkSession, "html", compute_batch_votes, _PATH_VOTES_TYPE
    )
    return pages.filter(_extract_host() != "").select(
        _extract_host().alias("host"), _page_key(), votes.alias("votes")
    )


def _aggregate_path_votes(path_votes: DataFrame, config: ConsensusConfig) -> DataFrame:
    def varies(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    vote_share = F.avg(F.col("is_best").cast("int"))
    is_article = (
        varies("content")
        & (F.count_if("is_best") >= config.min_votes)
        & (vote_share >= config.min_share)
    )
    is_template = (
        ~varies("content") & varies("page") & (F.count("*") >= config.min_fixed)
    )
    path_stats = (
        path_votes.select("host", F.inline("votes"))
        .filter(F.col("content") != 0)
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("pages"),
            vote_share.alias("share"),
            is_article.alias("wins"),
            is_template.alias("is_fixed"),
        )
    )
    return path_stats.filter("wins OR is_fixed").drop("wins")


def _extract_article_text(
    pages: DataFrame, path_votes: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Extract each page's article text using the consensus paths.

    A page is joined only to the statistics for its own paths, so row size does not grow with host size.
    """

    def extract_page_text(html: str, path_stats: list[dict] | None) -> str:
        page = ParsedPage(html)
        containers = page.containers()
        paths_by_hash = {_hash_path(path): path for path in containers}
        stats_by_path = {
            paths_by_hash[stats["path"]]: stats for stats in path_stats or ()
        }
        template_paths = {
            path for path, stats in stats_by_path.items() if stats["is_fixed"]
        }
        article_paths = sorted(
            stats_by_path.keys() - template_paths,
            key=lambda path: (
                -stats_by_path[path]["share"],
                -stats_by_path[path]["pages"],
                path,
            ),
        )
        best_path, best_elements = next(iter(containers.items()))
        if (
            best_path in template_paths
            and best_elements[0].in_story
            and not article_paths
        ):
            # An article published at several URLs has identical text, so it is misclassified as a template.
            return page.text_of(best_elements)
        template_elements = {
            element for path in template_paths for element in containers.pop(path)
        }
        candidates = [containers[path] for path in (*article_paths, *containers)]
        return page.text_of(candidates[0], template_elements) if candidates else ""

    def extract_batch_text(html_batch: pa.Array, stats_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(html.as_py(), stats.as_py())
                for html, stats in zip(html_batch, stats_batch)
            ],
            pa.string(),
        )

    prepare_workers(pages.sparkSession)
    page_paths = path_votes.select(
        "host", "page_key", F.explode("votes.path").alias("path")
    )
    matched_paths = page_paths.join(
        apply_join_strategy(consensus_paths, consensus_paths.count()), ["host", "path"]
    )
    stats_agg = F.collect_set(F.struct("path", "is_fixed", "share", "pages")).alias(
        "verdicts"
    )
    stats_by_page = materialize(matched_paths.groupBy("page_key").agg(stats_agg))
    # Count each key and array entry as one row: each is about the size of the narrow rows `apply_join_strategy` assumes.
    stats_by_page = apply_join_strategy(
        stats_by_page, stats_by_page.agg(F.sum(F.size("verdicts") + 1)).first()[0] or 0
    )
    pages_with_stats = pages.select("page_id", "url", "html", _page_key()).join(
        stats_by_page, "page_key", "left"
    )
    text = F.arrow_udf(extract_batch_text, "string")(sanitize_text("html"), "verdicts")
    return pages_with_stats.select("page_id", "url", text.alias("text"))


def _hash_path(path: str) -> int:
    return xxh3_64_intdigest(path.encode()) - 2**63


def _page_key() -> Column:
    """Build a join key from the host and HTML, which determine the text, since ids may be null or duplicated."""
    return F.unhex(
        F.sha2(
            F.concat_ws(" ", sanitize_text(_extract_host()), sanitize_text("html")), 256
        )
    ).alias("page_key")


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
