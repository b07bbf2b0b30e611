"""Check that every catalog rule is the first match for at least one realistic user agent.

Version numbers and device names are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from footfall.functions import agent_catalog as catalog
from footfall.session import create_small_dataframe

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
PC = f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT} Chrome/86.0.4240.75 Safari/537.36"
ANDROID = f"Mozilla/5.0 (Linux; Android 10; SM-G973F) {WEBKIT} Chrome/86.0 Mobile Safari/537.36"
IOS = f"Mozilla/5.0 (iPhone; CPU iPhone OS 14_1 like Mac OS X) {WEBKIT}"
MAC = f"Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) {WEBKIT}"
GECKO = "rv:82.0) Gecko/20100101 Firefox/82.0"
IN_APP = f"{IOS} Mobile/15E148"
SILK = f"Mozilla/5.0 (Linux; Android 9; KFMAWI) {WEBKIT} Silk/86.3.2 like Chrome/86.0 Safari/537.36"
BLACKBERRY = (
    f"Mozilla/5.0 (BB10; Touch) {WEBKIT} Version/10.3.3.2205 Mobile Safari/537.35+"
)
LUMIA = "Mozilla/5.0 (compatible; MSIE 10.0; Windows Phone 8.0; Trident/6.0; IEMobile/10.0; ARM)"
LG_TV = (
    f"Mozilla/5.0 (Web0S; Linux/SmartTV) {WEBKIT} Chrome/68.0.3440.106 Safari/537.36"
)
PLAYSTATION = f"Mozilla/5.0 (PlayStation 4 8.00) {WEBKIT}"

CRAWLERS = {
    "facebookexternalhit/1.1": "FacebookBot",
    f"{ANDROID} (compatible; Googlebot/2.1)": "Googlebot",
    "Mozilla/5.0 (compatible; Yahoo! Slurp)": "Yahoo! Slurp",
    "Mozilla/5.0 (compatible; Baiduspider-render/2.0)": "Baiduspider-render",
    f"Mozilla/5.0 (Linux; Android 7.0;) {WEBKIT} (compatible; PetalBot;)": "PetalBot",
}
BROWSERS = CRAWLERS | {
    f"{IN_APP} [FBAN/MessengerForiOS;FBAV/290.0]": "Facebook Messenger",
    f"{ANDROID} [FB_IAB/FB4A;FBAV/295.0;]": "Facebook",
    f"{IN_APP} Instagram 165.0.0.20.119 (iPhone12,1; iOS 14_1)": "Instagram",
    f"{IN_APP} musical_ly_17.9.0 JsSdk/2.0": "TikTok",
    f"{IN_APP} MicroMessenger/7.0.17(0x17001129)": "WeChat",
    f"{IN_APP} Safari Line/10.18.0": "LINE",
    f"{IOS} GSA/132.0.340 Mobile/15E148 Safari/604.1": "Google",
    f"{IN_APP} [ShopApp/4.2]": "ShopApp",
    ANDROID.replace("SM-G973F", "SM-G973F Build/QP1A; wv"): "Chrome Mobile WebView",
    IN_APP: "Mobile Safari UI/WKWebView",
    f"{ANDROID} EdgA/45.09.4.5079": "Edge Mobile",
    f"{PC} Edg/86.0.622.38": "Edge",
    "Opera/9.80 (Android; Opera Mini/51.0/191.227; U; en) Presto/2.12.423": "Opera Mini",
    f"{IOS} OPT/2.6.0 Mobile/15E148 Safari/604.1": "Opera Touch",
    f"{ANDROID} OPR/60.3.3004.55692": "Opera Mobile",
    f"{PC} OPR/72.0.3815.186": "Opera",
    ANDROID.replace("Chrome/", "SamsungBrowser/12.1 Chrome/"): "Samsung Internet",
    ANDROID.replace("Mobile", "UCBrowser/13.3.2.1303 Mobile"): "UC Browser",
    PC.replace("Safari/", "YaBrowser/20.9.3.136 Safari/"): "Yandex Browser",
    ANDROID.replace("Mobile", "HuaweiBrowser/11.0.3.304 Mobile"): "Huawei Browser",
    ANDROID.replace("Mobile", "MQQBrowser/10.8 Mobile"): "QQ Browser Mobile",
    f"{PC} Core/1.70.3776.400 QQBrowser/10.6.4212.400": "QQ Browser",
    PC.replace("Chrome/", "coc_coc_browser/91.0.148 Chrome/"): "Coc Coc",
    f"{ANDROID} T7/11.1 baidubrowser/7.19.13.0": "Baidu Browser",
    SILK: "Amazon Silk",
    ANDROID.replace("Safari/", "DuckDuckGo/5 Safari/"): "DuckDuckGo Mobile",
    f"{PC} Vivaldi/3.4": "Vivaldi",
    f"Mozilla/5.0 (X11; Linux x86_64; {GECKO} SeaMonkey/2.53.4": "SeaMonkey",
    "HbbTV/1.1.1 (;Samsung;SmartTV2013;T-FXPDEUC-1102.2;;) WebKit": "HbbTV",
    f"Mozilla/5.0 (Windows NT 10.0; {GECKO} PaleMoon/28.15.0": "Pale Moon",
    ANDROID.replace("Chrome/", "Version/4.0 Focus/8.8.3 Chrome/"): "Firefox Focus",
    f"{IOS} FxiOS/29.0 Mobile/15E148 Safari/605.1.15": "Firefox iOS",
    f"Mozilla/5.0 (Android 10; Mobile; {GECKO}": "Firefox Mobile",
    f"Mozilla/5.0 (Windows NT 10.0; {GECKO}": "Firefox",
    f"{IOS} CriOS/86.0.4240.93 Mobile/15E148 Safari/604.1": "Chrome Mobile iOS",
    f"Mozilla/5.0 (X11; Linux x86_64) {WEBKIT} Ubuntu Chromium/86.0 Chrome/86.0": "Chromium",
    ANDROID: "Chrome Mobile",
    PC: "Chrome",
    LUMIA: "IE Mobile",
    "Mozilla/5.0 (Windows NT 10.0; WOW64; Trident/7.0; rv:11.0) like Gecko": "IE",
    BLACKBERRY: "BlackBerry WebKit",
    f"Mozilla/5.0 (Linux; U; Android 4.1.2) {WEBKIT} Version/4.0 Mobile Safari/534": "Android",
    f"{IOS} Version/14.0 Mobile/15E148 Safari/604.1": "Mobile Safari",
    f"{MAC} Version/14.0 Safari/605.1.15": "Safari",
    MAC: "Apple Mail",
    "python-requests/2.24.0": "Python Requests",
    "Wget/1.20.3 (linux-gnu)": "Wget",
}
OPERATING_SYSTEMS = {
    LUMIA: "Windows Phone",
    PLAYSTATION: "PlayStation",
    PC: "Windows",
    "AppleTV6,2/14.2": "tvOS",
    f"Mozilla/5.0 (X11; Linux armv7l) {WEBKIT} Chrome/84.0 Safari/537.36 CrKey/1.49": "Chromecast",
    LG_TV: "webOS",
    f"Mozilla/5.0 (Mobile; Nokia_8110_4G; {GECKO} KAIOS/2.5": "KaiOS",
    BLACKBERRY: "BlackBerry OS",
    f"Mozilla/5.0 (Symbian/3; Series60/5.3 NokiaN8-00/111.040) {WEBKIT}": "Symbian OS",
    ANDROID: "Android",
    IN_APP: "iOS",
    f"Mozilla/5.0 (X11; CrOS x86_64 13421.89.0) {WEBKIT} Chrome/86.0 Safari/537.36": "Chrome OS",
    MAC: "Mac OS X",
    "MobileSafari/604.1 CFNetwork/1197 Darwin/20.0.0": "iOS",
    f"Mozilla/5.0 (X11; Fedora; Linux x86_64; {GECKO}": "Fedora",
    f"Mozilla/5.0 (X11; FreeBSD amd64; {GECKO}": "FreeBSD",
    f"Mozilla/5.0 (X11; SunOS i86pc; {GECKO}": "Solaris",
    f"Mozilla/5.0 (X11; Linux x86_64; {GECKO}": "Linux",
}
DEVICE_KINDS = dict.fromkeys(CRAWLERS, "crawler") | {
    LG_TV: "television",
    PLAYSTATION: "console",
    SILK: "tablet",
    ANDROID: "phone",
    PC: "computer",
}


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([*catalog.CRAWLERS, *catalog.IN_APP_BROWSERS, *catalog.BROWSERS], BROWSERS),
        (catalog.SYSTEMS, OPERATING_SYSTEMS),
        (catalog.DEVICE_KINDS, DEVICE_KINDS),
    ],
    ids=["browsers", "systems", "device kinds"],
)
def test_every_rule_classifies_a_user_agent(spark, rules, expected):
    indexed_rules = [(pattern, str(index)) for index, (pattern, _) in enumerate(rules)]
    agents_df = create_small_dataframe(spark, list(zip(expected)), {"agent": "string"})
    agent_col = F.col("agent")
    label_col, rule_index_col = (
        catalog.first_match(agent_col, rule_set) for rule_set in (rules, indexed_rules)
    )
    rows = agents_df.select(agent_col, label_col, rule_index_col).collect()
    assert {user_agent: label for user_agent, label, _ in rows} == expected
    assert {index for *_, index in rows} == {index for _, index in indexed_rules}
