"""Shop-specific URL rules. Only this module needs adapting for a different site structure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.urls import strip_query_and_fragment, extract_query_parameter

HOME_PAGE = "https://shop.example.com:443/"

# Top-level path segments that models use as categories; the empty string is the home page.
SECTIONS = (
    "",
    "account",
    "aisle",
    "assets",
    "basket",
    "checkout",
    "deal",
    "find",
    "help",
    "item",
    "order",
    "status",
    "svc",
)


def is_item(page: Column) -> Column:
    """Check whether the page is a product page."""
    return page.contains("/item/")


def is_basket(page: Column) -> Column:
    """Check whether the page is the shopping basket."""
    return page.endswith("/basket")


def is_checkout(page: Column) -> Column:
    """Check whether the page is a checkout step."""
    return page.endswith("/checkout")


def is_order(page: Column) -> Column:
    """Check whether the page is an order confirmation."""
    return page.endswith("/order/done")


def extract_search_term(uri: Column | str) -> Column:
    """Return a search-page hit's term, lowercased and URL-decoded where possible, or null."""
    raw_term = extract_query_parameter(uri, "q")
    term = F.lower(F.trim(F.coalesce(F.try_url_decode(raw_term), raw_term)))
    return F.when(strip_query_and_fragment(uri).endswith("/find"), term)


def extract_campaign_source(uri: Column | str) -> Column:
    """Return the campaign source (``utm_source``), or null."""
    return extract_query_parameter(uri, "utm_source")


def extract_visitor_token(uri: Column | str) -> Column:
    """Return the token that identifies a visitor across IP addresses, or null."""
    return extract_query_parameter(uri, "vid")
