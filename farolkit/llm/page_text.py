"""The main text of web pages, told from the rest by the ratios of their tag paths."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("head title script style noscript template iframe object svg math canvas audio video nav footer aside form button select "
                     "textarea input menu dialog".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words in a class or id that mark an element as something beside the article.
LEFT_OUT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
                           "notices alert popup modal overlay newsletter subscribe subscription signup login sidebar widget widgets related recommended "
                           "recommendations share sharing social nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar "
                           "header footer comment comments disqus replies reply respond discussion".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same group ends, up to the nearest enclosing one.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PUNCTUATION = re.compile(r"[.,;:!?…、。，？！]")
#: A path is kept from this share of the best path's score.
LEAST_SHARE = 0.25
#: What a path outside the marked article counts: text there must be far richer to be taken for the article.
UNMARKED_WEIGHT = 0.1
#: Classes that tell what an element holds or what its text is about, not what it is itself.
OTHERS_NAMES = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)-\S*")


class _Blocks(HTMLParser):
    """Collects a page's blocks of text as (tag path, path of the marked article around it, texts)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, str, bool | str, str]] = [("", "", False, "")]  # tag, path, left out ("form": by a form only), path of the marked article
        self.blocks: list[tuple[str, str, list[str]]] = []
        self.open = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                self.handle_data(" " if tag == "br" else "")
                return
        else:
            self.open = False
            self._end({"p"}, {"table", "button", "object"})
            if tag in ENDED_BY:
                self._end(*ENDED_BY[tag])
        if tag in VOID:
            return
        _, path, left_out, article = self.stack[-1]
        if not left_out or left_out == "form" and tag in ("article", "main"):  # some pages put everything into one form
            left_out = self._is_left_out(tag, dict(attrs), bool(article)) and ("form" if tag == "form" else True)
        if tag not in INLINE:
            path = f"{path}/{tag}"
        if tag in ("article", "main"):
            article = article or path
        self.stack.append((tag, path, left_out, article))

    @staticmethod
    def _is_left_out(tag: str, attrs: dict[str, str | None], article: bool) -> bool:
        # The header of an article holds its headline; that of a page doesn't.
        if tag in LEFT_OUT or tag == "header" and not article or "hidden" in attrs or (attrs.get("role") or "").lower() in LEFT_OUT_ROLES:
            return True
        if tag in ("html", "body", "main") or not ("class" in attrs or "id" in attrs):
            return False
        names = set(re.findall("[a-z]+", OTHERS_NAMES.sub("", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())))
        return bool(names & (LEFT_OUT_NAMES - {"header"} if article else LEFT_OUT_NAMES))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Like a browser, read declarations such as ``<![if x]>`` as comments; an unfinished one goes on to the end."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        end = self.parse_bogus_comment(i, report)
        return end if end > 0 else len(self.rawdata)

    def _end(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] in tags:
                del self.stack[depth:]
                return
            if self.stack[depth][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.open = False
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data: str) -> None:
        _, path, left_out, article = self.stack[-1]
        if left_out:
            return
        if not self.open:
            self.blocks.append((path, article, []))
            self.open = True
        self.blocks[-1][2].append(data)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Menus, page headers, footers, sidebars, notices, adverts, forms and reader comments are
    told by their elements, roles, classes and ids.  The rest is judged by tag path: a
    path's ratio is the mean text length of its blocks times their punctuation, both as
    logarithms.  It is averaged with the best ratio of its surroundings, so that a headline
    or a short last paragraph counts with its neighbours.  Surroundings are the article that
    the page marks, or else the parent element.  Paths near the best one are kept.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(path, article, " ".join("".join(texts).split())) for path, article, texts in parser.blocks]
    blocks = [block for block in blocks if block[2]]
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    around: dict[str, str] = {}
    for path, article, text in blocks:
        around[path] = article or path.rpartition("/")[0]
        own = sums[path]
        own[0] += 1
        own[1] += len(text)
        own[2] += len(PUNCTUATION.findall(text))
    ratio = {path: math.log1p(chars / count) * math.log1p(1 + marks / count) for path, (count, chars, marks) in sums.items()}
    best: dict[str, float] = defaultdict(float)
    for path, value in ratio.items():
        best[around[path]] = max(best[around[path]], value)
    marked = {path for path, article, _ in blocks if article}
    score = {path: (value + best[around[path]]) / 2 * (UNMARKED_WEIGHT if marked and path not in marked else 1) for path, value in ratio.items()}
    least = LEAST_SHARE * max(score.values(), default=0)
    return "\n\n".join(text for path, _, text in blocks if score[path] >= least)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extracted_text(html: Column | str) -> Column:
    """The main text of a column of pages; an empty string for a null page or one without text."""
    return _main_text(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The pages with their main text in place of their markup.

    Keeps all other columns and every row, repeated ones and those without id too; a column
    that is already called ``text_column`` is replaced.
    """
    return pages.withColumn(text_column, extracted_text(html_column)).drop(*{html_column} - {text_column})
