"""Training corpus preparation: filtering, deduplication, sanitisation, scoring, search, tokenisation and sharding.

Nothing else in the library imports this package. Unless documented otherwise, operators treat null text as an empty
string and replace invalid UTF-8 bytes with U+FFFD.
"""
