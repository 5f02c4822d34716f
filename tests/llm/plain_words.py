"""Plain versions of the texts' words, for comparison."""

import re


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def blank_separated(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
