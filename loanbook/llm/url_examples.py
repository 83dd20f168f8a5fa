"""A small table of labelled URLs, for the filter to learn from.

All addresses are made up of everyday words, under the domains reserved for
examples. Unwanted words stand for gambling, pills, adult content, trackers, link
farms and other tricks; wanted ones for what people write for readers.
"""

from __future__ import annotations

UNWANTED = """
casino poker slots jackpot roulette betting bets lottery pills pharmacy meds viagra dietpill steroids adult porn xxx sexy escorts
ads adserver track tracker popup banner affiliate spam linkfarm farm backlinks followers clickbait payday fastcash freemoney
doubler crack keygen warez torrent replica cheap discount winner prize free
""".split()
WANTED = """
garden weather north theatre nation library education mother brother reader stationery therapy town history river translation
station theory mountain health care bread astronomy chess thought parent orchestra thistle singing photo village railway thread
mathematics trail bookshelf fishing architecture sailing farmers market birds ethics earth seaside winter language cathedral school
wood thinking speech alphabet address recipe museum science travel music poetry painting cycling forest kitchen teacher council
engineering nature lighthouse football theology tradition
""".split()
#: Words that either kind of site has in its name.
NEUTRAL = "online best shop my top home club world daily city".split()


def addresses(words: list[str]) -> list[str]:
    """Four addresses for each word, alone and with a neutral word; all words get the same subdomains, languages and lengths of path."""
    found = []
    for i, word in enumerate(words):
        other = NEUTRAL[i % len(NEUTRAL)]
        for n, name in enumerate((word, f"{word}-{other}", f"{other}{word}", f"{word}{other}")):
            start, language = ("", "www.", "m.", "blog.")[(i + n) % 4], ("en", "de", "fr", "es")[(i // 4 + n) % 4]
            found.append(f"https://{start}{name}.example.{('com', 'net', 'org')[(i + n) % 3]}/{language}/{10**n}")
    return found
