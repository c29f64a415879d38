"""Slow, sequential reference crawler built on the standard library to validate the Spark jobs."""

import json
import re
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.tables import read_rows


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("document")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attributes}
        )
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        del self.open[max(depths, default=len(self.open)) :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data


def extract_text(element: Element) -> str:
    raw = "".join(
        "\0" if node.tag == "br" else node.text or "" for node in element.iter()
    )
    return "\n".join(" ".join(line.split()) for line in raw.split("\0")).strip()


def _matches_selector_step(element: Element, step: str) -> bool:
    parts = re.fullmatch(
        r"(\w*)(?:#([\w-]+))?(?:\.([\w-]+))?(?:\[(\w+)\*='(.*)'\])?", step
    )
    if not parts or element.tag == "#text":
        return False
    tag, id_, class_, attribute, substring = parts.groups()
    return (
        tag.lower() in ("", element.tag)
        and id_ in (None, element.get("id"))
        and class_ in (None, *element.get("class", "").split())
        and (not attribute or substring in element.get(attribute, ""))
    )


def select(root: Element, selectors: list[str]) -> list[Element]:
    for selector in selectors:
        css = re.sub(r"//(\w+)\[contains\(@(\w+), ('.*')\)\]", r"\1[\2*=\3]", selector)
        matches = {root}
        for combinator, step in re.findall(r"(>?) ?([^ >]+)", css):
            candidates = (
                e
                for node in matches
                for e in (list(node) if combinator else list(node.iter())[1:])
            )
            matches = {
                element
                for element in candidates
                if _matches_selector_step(element, step)
            }
        if matches:
            return [element for element in root.iter() if element in matches]
    return []


def first_text(page: dict, selectors: list[str], default=None):
    matches = select(page["root"], selectors)
    return extract_text(matches[0]) if matches else default


def extract_spec_pairs(page: dict, selectors: list[str]) -> list[tuple[str, str]]:
    pairs = []
    for row in select(page["root"], selectors):
        if row.tag == "tr":
            cells = row.findall(".//td")[:2]
        else:
            cells = row.findall(".//p")[:1] + row.findall(".//div")[:1]
        if len(cells) == 2:
            pairs.append((extract_text(cells[0]), extract_text(cells[1])))
    return pairs


def extract_links(page: dict, selectors: list[str]) -> list[tuple[int, str]]:
    hrefs = (
        element.get("href", "").strip() for element in select(page["root"], selectors)
    )
    return list(
        enumerate((urljoin(page["url"], href) for href in hrefs if href), start=1)
    )


def _parse_string_list(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(v, str) for v in value)
        else None
    )


def _matches_pattern(pattern: str, text: str) -> bool:
    try:
        return bool(pattern and re.search(pattern, text, re.IGNORECASE))
    except re.error:
        return False


class ReferenceCrawler:
    def __init__(self, data_dir: str):
        self.pages = read_rows(data_dir, "crawl_pages")
        self.pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
        sites = sorted(
            read_rows(data_dir, "crawl_site_config"), key=lambda s: -s["site_id"]
        )
        self.sites = {site["site_name"]: site for site in sites if site["is_active"]}
        self.selector_rows = read_rows(data_dir, "crawl_selector_config")
        self.mappings = read_rows(data_dir, "crawl_field_mapping")

    def fetched(self, page_kind: str, active_only: bool = True):
        for page in self.pages:
            if page["page_kind"] == page_kind and page["html"] is not None:
                if page["site_name"] in self.sites or not active_only:
                    yield page | {"root": _HtmlTreeBuilder(page["html"]).open[0]}

    def selectors(self, page: dict, key: str) -> list[str]:
        lookup_key = (self.sites[page["site_name"]]["site_id"], key)
        candidates = [
            (row["priority"] is not None, row["priority"], row["selector_id"], values)
            for row in self.selector_rows
            if (row["site_id"], row["selector_key"]) == lookup_key
            and (values := _parse_string_list(row["selector_values"])) is not None
        ]
        return max(candidates)[-1] if candidates else []

    def pairs(self, page: dict) -> list[tuple[str, str]]:
        return extract_spec_pairs(page, self.selectors(page, "specs_table_rows"))

    def rule(self, site_name: str, label: str) -> tuple:
        matching_rules = [
            (rule["mapping_id"], rule["field_name"])
            for rule in self.mappings
            if rule["site_id"] == self.sites[site_name]["site_id"]
            if _matches_pattern(rule["regex_pattern"], label)
            or any(
                k.lower() in label.lower()
                for k in _parse_string_list(rule["mapping_keywords"]) or []
            )
        ]
        return min(matching_rules, default=(None, None))

    def links(self):
        """Yield ``(page, position, link)`` in discovery order."""
        for page in self.fetched("list"):
            for position, link in extract_links(
                page, self.selectors(page, "product_link_selectors")
            ):
                yield page, position, link

    def product_links(self):
        include_pattern = "dien-thoai|iphone|samsung|xiaomi|oppo|tecno|honor|nubia|sony|nokia|vivo|realme"
        for page, position, link in self.links():
            if pattern := self.sites[page["site_name"]]["link_validation_pattern"]:
                is_product = _matches_pattern(pattern, link)
            else:
                is_excluded = _matches_pattern("bo-loc|mobile/|sforum|tin-tuc", link)
                is_product = (
                    _matches_pattern(f"{include_pattern}|oneplus", link)
                    and not is_excluded
                )
            if is_product:
                yield page, position, link.split("?")[0]
