"""Extended user-agent catalogue covering crawlers, in-app browsers, TVs, consoles and tools.

Each rule maps a regular expression to a family; the first match wins. If the family is
:data:`USE_MATCHED_TEXT`, the first capture group is used as the name, so unlisted crawlers and
apps can still be distinguished.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.user_agents import OTHER
from footfall.schema import MAX_NAME_LENGTH

USE_MATCHED_TEXT = None

CatalogRule = tuple[str, str | None]

CRAWLERS: Sequence[CatalogRule] = (
    (r"facebookexternalhit|Facebot", "FacebookBot"),
    (
        r"(Googlebot(?:-Image|-Video|-News)?|AdsBot-Google|Mediapartners-Google)",
        USE_MATCHED_TEXT,
    ),
    (
        r"(Yahoo! Slurp|BingPreview|ia_archiver|HeadlessChrome|PhantomJS|Scrapy)",
        USE_MATCHED_TEXT,
    ),
    (
        r"(?i)(?<![\w-])([\w-]*(?:bot|spider|crawler|scraper)(?:-[a-z]+)?)/",
        USE_MATCHED_TEXT,
    ),
    (
        r"(?i)(?:\A|compatible; ?)([\w-]*(?:bot|spider|crawler|scraper))\b",
        USE_MATCHED_TEXT,
    ),
)

IN_APP_BROWSERS: Sequence[CatalogRule] = (
    (r"FBAN/Messenger|FB_IAB/(?:MESSENGER|Orca)", "Facebook Messenger"),
    (r"FBAN/|FBAV/|FB_IAB/", "Facebook"),
    (
        r"\b(Instagram|Pinterest|Snapchat|Twitter|LinkedIn|WhatsApp|Flipboard|Slack)",
        USE_MATCHED_TEXT,
    ),
    (r"musical_ly|BytedanceWebview|TikTok", "TikTok"),
    (r"MicroMessenger/", "WeChat"),
    (r"\bLine/", "LINE"),
    (r"\bGSA/", "Google"),
    (r"\[([A-Za-z][\w.-]*)/", USE_MATCHED_TEXT),
    (r"; wv\).*Chrome/", "Chrome Mobile WebView"),
    (r"\((?:iPhone|iPad|iPod)(?!.*Safari).*AppleWebKit", "Mobile Safari UI/WKWebView"),
)

BROWSERS: Sequence[CatalogRule] = (
    (r"EdgA/|EdgiOS/|Windows Phone.*Edge/", "Edge Mobile"),
    (r"Edge?/", "Edge"),
    (r"Opera Mini|OPiOS/", "Opera Mini"),
    (r"\bOPT/", "Opera Touch"),
    (r"Opera Mobi|Mobile Safari.*OPR/", "Opera Mobile"),
    (r"OPR/|\bOpera[/ ]", "Opera"),
    (r"SamsungBrowser/", "Samsung Internet"),
    (r"UC ?Browser|UCWEB", "UC Browser"),
    (r"YaBrowser/", "Yandex Browser"),
    (r"HuaweiBrowser/", "Huawei Browser"),
    (r"MQQBrowser/", "QQ Browser Mobile"),
    (r"QQBrowser/", "QQ Browser"),
    (r"coc_coc_browser/", "Coc Coc"),
    (r"(?i)baidubrowser", "Baidu Browser"),
    (r"\bSilk/", "Amazon Silk"),
    (r"Mobile.*DuckDuckGo/", "DuckDuckGo Mobile"),
    (
        r"\b(MiuiBrowser|Vivaldi|Brave|Whale|Maxthon|Puffin|DuckDuckGo|Electron)/",
        USE_MATCHED_TEXT,
    ),
    (
        r"\b(SeaMonkey|Waterfox|Iceweasel|Thunderbird|Epiphany|Konqueror|Midori)/",
        USE_MATCHED_TEXT,
    ),
    (r"\b(HbbTV|NetFront|NintendoBrowser|Espial|Roku)/", USE_MATCHED_TEXT),
    (r"PaleMoon/", "Pale Moon"),
    (r"\b(?:Focus|Klar)/", "Firefox Focus"),
    (r"FxiOS/", "Firefox iOS"),
    (r"(?:Mobile|Tablet);.*Firefox/", "Firefox Mobile"),
    (r"Firefox/", "Firefox"),
    (r"CriOS/", "Chrome Mobile iOS"),
    (r"Chromium/", "Chromium"),
    (r"Chrome/.*Mobile", "Chrome Mobile"),
    (r"Chrome/", "Chrome"),
    (r"IEMobile", "IE Mobile"),
    (r"MSIE |Trident/", "IE"),
    (r"BB10|BlackBerry|PlayBook", "BlackBerry WebKit"),
    (r"Android.*Version/.*Safari/", "Android"),
    (r"(?:iPhone|iPad|iPod|Mobile).*Safari/", "Mobile Safari"),
    (r"Safari/", "Safari"),
    (r"Macintosh.*AppleWebKit", "Apple Mail"),
    (r"\Apython-requests/", "Python Requests"),
    (r"\A(?!Mozilla/)([A-Za-z][\w.-]*)/[0-9]", USE_MATCHED_TEXT),
)

SYSTEMS: Sequence[CatalogRule] = (
    (r"Windows Phone", "Windows Phone"),
    (
        r"\b(Xbox|PlayStation|Nintendo|Roku|Tizen|Fuchsia|HarmonyOS|Sailfish)",
        USE_MATCHED_TEXT,
    ),
    (r"Windows|Win(?:NT|32|95|98)", "Windows"),
    (r"Apple ?TV|tvOS", "tvOS"),
    (r"CrKey", "Chromecast"),
    (r"(?i)web[o0]s|NetCast", "webOS"),
    (r"(?i)KaiOS", "KaiOS"),
    (r"BB10|BlackBerry|PlayBook", "BlackBerry OS"),
    (r"Symbian|SymbOS", "Symbian OS"),
    (r"Android|\bSilk/", "Android"),
    (r"iPhone|iPad|iPod|\biOS\b", "iOS"),
    (r"CrOS", "Chrome OS"),
    (r"Mac OS X|Macintosh", "Mac OS X"),
    (r"CFNetwork/.*Darwin/", "iOS"),
    (
        r"\b(Ubuntu|Fedora|Debian|CentOS|Red Hat|SUSE|Linux Mint|Gentoo)",
        USE_MATCHED_TEXT,
    ),
    (r"\b(FreeBSD|OpenBSD|NetBSD)", USE_MATCHED_TEXT),
    (r"SunOS", "Solaris"),
    (r"(?i)linux", "Linux"),
)

DEVICE_KINDS: Sequence[CatalogRule] = (
    *((pattern, "crawler") for pattern, _ in CRAWLERS),
    (
        r"(?i)tv\b|television|bravia|netcast|web0s|roku|crkey|(?-i)\bAFT[A-Z]",
        "television",
    ),
    (r"Xbox|PlayStation|Nintendo", "console"),
    (r"iPad|Tablet(?! PC)|PlayBook|Kindle|Android(?!.*Mobi)", "tablet"),
    (r"Mobi|iPhone|iPod|Windows Phone|BlackBerry|Symbian|Opera Mini", "phone"),
    (r"Windows|Macintosh|X11|CrOS", "computer"),
)


def first_match(
    user_agent: Column, rules: Sequence[CatalogRule], default: str = OTHER
) -> Column:
    """Return the first matching rule's family or the default, truncated to ``MAX_NAME_LENGTH``."""
    candidates = [
        F.when(
            user_agent.rlike(pattern),
            (
                F.regexp_extract(user_agent, pattern, 1)
                if family is USE_MATCHED_TEXT
                else family
            ),
        )
        for pattern, family in rules
    ]
    return F.left(F.coalesce(*candidates, F.lit(default)), F.lit(MAX_NAME_LENGTH))


def browser_family(user_agent: Column) -> Column:
    """Extract the crawler, app or browser family from a user agent."""
    return first_match(user_agent, [*CRAWLERS, *IN_APP_BROWSERS, *BROWSERS])


def os_family(user_agent: Column) -> Column:
    """Extract the operating system family from a user agent."""
    return first_match(user_agent, SYSTEMS)


def parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Parse a user agent into ``browser_name``, ``os_name`` and ``device_kind`` columns."""
    return {
        "browser_name": browser_family(user_agent),
        "os_name": os_family(user_agent),
        "device_kind": first_match(user_agent, DEVICE_KINDS, default="other"),
    }
