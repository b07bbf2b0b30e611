"""Classify user agents into the browser and OS families used as warehouse dimension keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "Other"

# A family name and its required substrings, all of which must occur. The first matching rule wins.
FamilyRule = tuple[str, Sequence[str]]

BROWSER_RULES: Sequence[FamilyRule] = (
    ("Edge", ["Edg/"]),
    ("Opera", ["OPR/"]),
    ("Samsung Internet", ["SamsungBrowser/"]),
    ("Chrome Mobile iOS", ["CriOS/"]),
    ("Firefox", ["Firefox/"]),
    ("Chrome Mobile", ["Chrome/", "Mobile"]),
    ("Chrome", ["Chrome/"]),
    ("Mobile Safari", ["Safari/", "Mobile"]),
    ("Safari", ["Safari/"]),
    ("IE", ["Trident/"]),
)

OS_RULES: Sequence[FamilyRule] = (
    ("iOS", ["iPhone"]),
    ("iOS", ["iPad"]),
    ("Android", ["Android"]),
    ("Windows", ["Windows NT"]),
    ("Chrome OS", ["CrOS"]),
    ("Mac OS X", ["Mac OS X"]),
    ("Ubuntu", ["Ubuntu"]),
    ("Linux", ["Linux"]),
)


def match_family(user_agent: Column, rules: Sequence[FamilyRule]) -> Column:
    """Return the first matching rule's family, or ``Other`` for null or unmatched user agents."""
    candidates = [
        F.when(reduce(operator.and_, map(user_agent.contains, substrings)), family)
        for family, substrings in rules
    ]
    return F.coalesce(*candidates, F.lit(OTHER))


def browser_family(user_agent: Column) -> Column:
    """Return the browser family of a user agent."""
    return match_family(user_agent, BROWSER_RULES)


def os_family(user_agent: Column) -> Column:
    """Return the operating system family of a user agent."""
    return match_family(user_agent, OS_RULES)
