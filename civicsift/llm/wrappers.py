"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  Their trees of text-bearing elements
are aligned with the host's most usual tree by simple tree matching, which makes the
elements of different pages comparable.  An element that says the same on nearly all
pages belongs to the template; one whose text varies is a slot for content.  Elements
that by their tag or name are menus, adverts, comments and the like never count.

Repeated siblings, such as the paragraphs of an article, fold into one element, so
trees stay small and a passage that many articles share isn't taken for a template.
Only trees and hashes are compared; the pages themselves aren't moved for it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.htmltext import Block, article_blocks, is_title
from civicsift.llm.tokens import slices
from civicsift.session import stored

MIN_PAGES = 5  # different pages that must show an element before it is judged
SAME_PERCENT = 90  # of them, how many say the same if it belongs to the template
MAX_SIBLINGS = 32  # kinds of elements told apart by name under one parent

Tree = list[tuple[int, str]]  # parent and label of each element, parents first


def outline(blocks: list[Block]) -> tuple[Tree, list[int]]:
    """The tree of the elements that hold the blocks, like siblings folded into one, and each block's element."""
    tree: Tree = []
    children: list[dict[str, int]] = [{}]  # by parent + 1
    places = []
    for block in blocks:
        node = -1
        for label in block.path:
            known = children[node + 1]
            if label not in known and len(known) >= MAX_SIBLINGS:
                label = label.split(" ", 1)[0]
            if label not in known:
                known[label] = len(tree)
                tree.append((node, label))
                children.append({})
            node = known[label]
        places.append(node)
    return tree, places


def match_trees(a: Tree, b: Tree) -> list[int]:
    """Simple tree matching: for each element of ``a`` its partner in ``b``, or -1.

    Partners have the same tag, matched parents and the same order among siblings.
    Of all such matchings one with the most partners is taken; the same names count as well.
    """

    def below(tree: Tree) -> list[list[int]]:
        found: list[list[int]] = [[] for _ in range(len(tree) + 1)]
        for i, (parent, _) in enumerate(tree):
            found[parent + 1].append(i)
        return found

    below_a, below_b = below(a), below(b)

    def pair(i: int, j: int) -> tuple[int, list[tuple[int, int]]]:
        weight = 1
        if i >= 0:
            label, other = a[i][1], b[j][1]
            if label.split(" ", 1)[0] != other.split(" ", 1)[0]:
                return 0, []
            weight = 2 if label == other else 1
        left, right = below_a[i + 1], below_b[j + 1]
        best: list[tuple[int, tuple]] = [(0, ())] * (len(right) + 1)  # weight and linked list of pairs
        for x in left:
            row = [(0, ())]
            for k, y in enumerate(right, 1):
                here, found = pair(x, y)
                taken = (best[k - 1][0] + here, (best[k - 1][1], found)) if here else (0, ())
                row.append(max(best[k], row[k - 1], taken, key=lambda entry: entry[0]))
            best = row
        pairs, chain = [(i, j)], best[-1][1]
        while chain:
            chain, found = chain
            pairs += found
        return weight + best[-1][0], pairs

    partner = [-1] * len(a)
    for i, j in pair(-1, -1)[1]:
        if i >= 0:
            partner[i] = j
    return partner


def _text_hash(texts: Iterable[str]) -> int:
    """A 64-bit hash of texts in order."""
    return int.from_bytes(blake2b("\n".join(texts).encode(), digest_size=8).digest(), "little", signed=True)


def _template_elements(pages: DataFrame) -> DataFrame:
    """``page`` and ``template``, the numbers of its elements that belong to its host's template."""

    def outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            trees, families, elements = [], [], []
            for html in batch.column("html").to_pylist():
                blocks = article_blocks(html)
                tree, places = outline(blocks)
                texts: dict[int, list[str]] = {}
                for block, place in zip(blocks, places, strict=True):
                    if not is_title(block):
                        texts.setdefault(place, []).append(block.text)
                trees.append(json.dumps(tree, separators=(",", ":")))
                families.append(_text_hash(block.text for block in blocks))
                elements.append([{"element": k, "says": _text_hash(v)} for k, v in texts.items()])
            yield pa.record_batch({
                "page": batch.column("page"), "host": batch.column("host"), "tree": pa.array(trees, pa.string()),
                "family": pa.array(families, pa.int64()),
                "elements": pa.array(elements, pa.list_(pa.struct([("element", pa.int32()), ("says", pa.int64())]))),
            })

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("tree").to_pylist(), batch.column("usual").to_pylist(), strict=True)
            partners = [match_trees(json.loads(tree), json.loads(usual)) for tree, usual in pairs]
            yield pa.record_batch({"host": batch.column("host"), "tree": batch.column("tree"),
                                   "partners": pa.array(partners, pa.list_(pa.int32()))})

    found = stored(
        pages.where("host <> '' AND html <> ''").select("page", "host", "html").mapInArrow(
            outlines, "page bigint, host string, tree string, family bigint, elements array<struct<element int, says bigint>>"
        ),
        "page-outlines",
    )
    different = found.dropDuplicates(["host", "family"])  # copies of a page say nothing about its template
    trees = different.groupBy("host", "tree").agg(F.count("*").alias("n"))
    usual = (
        trees.groupBy("host").agg(F.max(F.struct("n", "tree")).alias("top"), F.sum("n").alias("pages"))
        .where(F.col("pages") >= MIN_PAGES).select("host", F.col("top.tree").alias("usual"))
    )
    aligned = stored(
        trees.select("host", "tree").join(usual, "host").mapInArrow(align, "host string, tree string, partners array<int>"),
        "aligned-trees",
    )
    same = (
        different.join(aligned, ["host", "tree"]).select("host", "partners", F.inline("elements"))
        .select("host", F.get("partners", "element").alias("slot"), "says").where("slot >= 0")
        .groupBy("host", "slot", "says").agg(F.count("*").alias("n"))
        .groupBy("host", "slot").agg(F.sum("n").alias("pages"), F.max("n").alias("same"))
        .where((F.col("pages") >= MIN_PAGES) & (100 * F.col("same") >= SAME_PERCENT * F.col("pages")))
        .groupBy("host").agg(F.collect_set("slot").alias("constant"))
    )
    template = F.filter(
        F.transform("partners", lambda slot, i: F.when(F.array_contains("constant", slot), i)), lambda i: i.isNotNull()
    )
    parts = aligned.join(same, "host").select("host", "tree", template.alias("template")).where(F.size("template") > 0)
    return stored(found.join(parts, ["host", "tree"]).select("page", "template").dropDuplicates(["page"]), "template-elements")


def main_text(pages: DataFrame) -> DataFrame:
    """The text of each page's article, without what surrounds it.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns one row per row:
    ``page_id``, ``url`` and ``text``, the blocks of the article in page order, one per line, with character
    references decoded and white space made one blank.  Without a text it is empty, as for a NULL page.

    A page whose URL is NULL or has no host, or whose host has fewer than MIN_PAGES different pages, is judged
    by its own elements alone.  Repeated rows all get the same text, and copies of a page count once when a
    template is learned.  The main heading is always kept.
    """
    host = F.lower(F.regexp_extract("url", "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("page"))
    template = _template_elements(pages.withColumn("host", host))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            out = []
            for html, gone in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                blocks = article_blocks(html or "")
                if gone:
                    _, places = outline(blocks)
                    blocks = [b for b, place in zip(blocks, places, strict=True) if place not in gone or is_title(b)]
                out.append("\n".join(block.text for block in blocks))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(out, pa.string())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(template, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        texts, f"page_id {kind}, url string, text string"
    )
