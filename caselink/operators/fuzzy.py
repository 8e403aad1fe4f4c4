"""Fuzzy linking: token-sort and partial-token-set similarity joins.

Cases are reduced to their distinct probe strings before any scoring (one
probe per distinct typed name or text), the probes are matched against the
distinct candidate keys in tiles, and the result is joined back to
case versions through the skew-safe ``lookup_join``.
"""

from __future__ import annotations

from functools import cached_property, partial
from itertools import islice, takewhile

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import similarity as S
from caselink.functions import text as T
from caselink.functions.partial_names import PartialNameBlock
from caselink.operators.index import keyed_accounts, keyed_contacts
from caselink.operators.joins import lookup_join
from caselink.operators.matching import tiled_best
from caselink.operators.prep import case_versions
from caselink.operators.similar_names import CANDIDATE_TILE, PROBE_TILE, most_similar_names, token_sort_scorer
from caselink.sources.tables import materialize


def _ordered(c: pd.DataFrame) -> pd.DataFrame:
    return c.sort_values(["ord", "ckey"], kind="stable").reset_index(drop=True)


def account_key_candidates(accounts: DataFrame, key_fn=T.plain_company_key) -> DataFrame:
    """Distinct account keys with their first position and first namesake id."""
    return keyed_accounts(accounts, key_fn).groupBy(F.col("name_key").alias("ckey")).agg(
        F.min("row_ord").alias("ord"), F.min_by("Id", "row_ord").alias("cid"),
        F.min_by("Name", "row_ord").alias("cname"),
    )


def contact_key_candidates(contacts: DataFrame, key_fn=T.names_person_key) -> DataFrame:
    return keyed_contacts(contacts, key_fn).groupBy(F.col("person_key").alias("ckey")).agg(
        F.min("row_ord").alias("ord"), F.min_by("Id", "row_ord").alias("cid"),
        F.min_by("FullName", "row_ord").alias("cname"),
    )


def _probe_table(v: DataFrame) -> DataFrame:
    """Write the probing case versions once: the distinct probes, the tile
    sizes, the hot-key count and the final join all read this one table
    instead of each re-scanning and de-duplicating the case table."""
    return materialize(v.select("Id", "LastModifiedDate", "_probe"), "fuzzy-probes")


def _link(versions: DataFrame, probe_col: str, cands: DataFrame, best: DataFrame,
          threshold: float, out_id: str) -> DataFrame:
    ids = cands.select(F.col("ckey").alias("best_key"), "cid")
    matched = best.join(ids, "best_key", "left").select(
        F.col("pkey").alias(probe_col), "best_key", "score", "cid")
    j = lookup_join(versions, matched, probe_col, F.xxhash64("Id", "LastModifiedDate"))
    return j.select(
        "Id", "LastModifiedDate", "best_key", "score",
        F.when(F.col("score") >= F.lit(threshold), F.col("cid")).alias(out_id),
    )


def token_sort_account_link(cases: DataFrame, accounts: DataFrame, threshold: float = 85.0, links_only: bool = False) -> DataFrame:
    """The most similar account key of each typed name.

    With ``links_only`` the best key below the threshold is not looked for and stays null.
    """
    v = case_versions(cases, "AccountId", "Account_Name__c").where(T.is_blank("AccountId"))
    v = v.withColumn("_probe", T.plain_company_key("Account_Name__c")).where(F.col("_probe") != F.lit(""))
    v = _probe_table(v)
    cands = account_key_candidates(accounts)
    best = most_similar_names(v.select(F.col("_probe").alias("pkey")).distinct(), cands.select("ckey", "ord"),
                              threshold if links_only else 0.0)
    return _link(v, "_probe", cands, best, threshold, "account_id")


def token_sort_contact_link(cases: DataFrame, contacts: DataFrame, threshold: float = 85.0, links_only: bool = False) -> DataFrame:
    """The most similar contact key of each typed name; ``links_only`` as in ``token_sort_account_link``."""
    v = case_versions(cases, "ContactId", "Contact_Name__c").where(T.is_blank("ContactId"))
    v = v.withColumn("_probe", T.names_person_key("Contact_Name__c")).where(F.col("_probe") != F.lit(""))
    v = _probe_table(v)
    cands = contact_key_candidates(contacts)
    best = most_similar_names(v.select(F.col("_probe").alias("pkey")).distinct(), cands.select("ckey", "ord"),
                              threshold if links_only else 0.0)
    return _link(v, "_probe", cands, best, threshold, "contact_id")


def review_queue(cases: DataFrame, lookup: DataFrame, kind: str, threshold: float = 85.0) -> DataFrame:
    """Typed names whose best candidate scores below the threshold.

    ``kind`` is ``account`` (lookup = accounts) or ``contact`` (lookup = contacts).
    """
    if kind == "account":
        id_col, name_col, key_fn = "AccountId", "Account_Name__c", T.plain_company_key
        cands = account_key_candidates(lookup)
    else:
        id_col, name_col, key_fn = "ContactId", "Contact_Name__c", T.names_person_key
        cands = contact_key_candidates(lookup)
    names = (
        case_versions(cases, id_col, name_col).where(T.is_blank(id_col))
        .select(F.col(name_col).alias("raw")).distinct()
        .withColumn("pkey", key_fn("raw")).where(F.col("pkey") != F.lit(""))
    )
    best = most_similar_names(names.select("pkey").distinct(), cands.select("ckey", "ord"))
    best = best.join(cands.select(F.col("ckey").alias("best_key"), "cname"), "best_key", "left")
    out = names.join(best, "pkey").where(F.col("score") < F.lit(threshold))
    return out.select(
        F.lit(f"{kind}_low_score").alias("review_type"),
        F.col("raw").alias(f"{kind}_name"),
        F.col("cname").alias("best_match"),
        "score",
    )


# -- partial token set -------------------------------------------------------

CHUNK = 64
#: Probes of more characters are texts, which often hold a short name inside some word.
WHOLE_TEXT = 64


class _Contained:
    """Finds the first of many strings that lies in a given one or holds it."""

    def __init__(self, strings: list[str]):
        self.strings = strings

    @cached_property
    def _inside(self) -> ahocorasick.Automaton:
        """Finds all strings that lie in a text in one pass over it."""
        automaton = ahocorasick.Automaton()
        for i in reversed(range(len(self.strings))):
            if self.strings[i]:
                automaton.add_word(self.strings[i], i)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _by_length(self) -> dict[int, list[int]]:
        places: dict[int, list[int]] = {}
        for i, s in enumerate(self.strings):
            places.setdefault(len(s), []).append(i)
        return places

    def first(self, text: str, limit: int) -> int:
        """The first such position below ``limit``, or ``limit``."""
        size = len(text)
        if size >= limit:
            # Few strings are left: trying each is cheaper than a pass over the text.
            return next((i for i, s in enumerate(islice(self.strings, limit)) if (text in s if size <= len(s) else s in text)), limit)
        limit = min(limit, min((i for _, i in self._inside.iter(text)), default=limit))
        for length, places in self._by_length.items():
            if length >= size:
                limit = next((i for i in takewhile(limit.__gt__, places) if text in self.strings[i]), limit)
        return limit


def partial_token_scorer(p: pd.DataFrame, c: pd.DataFrame, threshold: float = 0.0) -> pd.DataFrame:
    """Best candidate key per probe by partial-token-set similarity.

    A shared word scores 100; earlier keys can only beat that hit by also
    scoring 100, which needs one word-set string to contain the other.  Probes
    without a shared word are scored exactly, visiting candidates by
    upper bounds and stopping once no remaining one can win.
    Probes without a candidate at or above ``threshold`` yield no row.
    """
    c = _ordered(c)
    keys = c["ckey"].tolist()
    ords = c["ord"].to_numpy()
    sets = [S.token_set_string(k) for k in keys]
    first_with: dict[str, int] = {}
    for i, k in enumerate(keys):
        for w in k.split():
            first_with.setdefault(w, i)
    names = PartialNameBlock(sets)
    texts = _LongProbes(sets)
    contained = _Contained(sets)
    # The score depends only on the probe's set of words, so probes that
    # differ in word order or repeats share one search.
    found: dict[str, tuple[float, int]] = {}
    rows = []
    for probe in p["pkey"].tolist():
        words = set(probe.split())
        if not words:
            continue
        ps = " ".join(sorted(words))
        hits = [first_with[w] for w in words if w in first_with]
        if not hits and len(ps) <= WHOLE_TEXT:
            ps = names.known_part(ps)
        if ps not in found:
            if hits:
                found[ps] = (100.0, contained.first(ps, min(hits)))
            elif len(ps) <= WHOLE_TEXT:
                found[ps] = names.best_part(ps, threshold)[::-1]
            elif (best_i := contained.first(ps, len(sets))) < len(sets):
                found[ps] = (100.0, best_i)
            else:
                found[ps] = texts.best(ps, threshold)
        best_s, best_i = found[ps]
        if best_i >= 0:
            rows.append((probe, keys[best_i], int(ords[best_i]), best_s))
    return pd.DataFrame(rows, columns=["pkey", "best_key", "best_ord", "score"])


class _LongProbes:
    """Character counts of all keys, made when the first long probe needs them."""

    def __init__(self, sets: list[str]):
        self.sets = sets

    @cached_property
    def _counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, int]]:
        cix = {ch: j for j, ch in enumerate(sorted({ch for s in self.sets for ch in s}))}
        counts = np.zeros((len(self.sets), len(cix)), dtype=np.int32)
        for i, s in enumerate(self.sets):
            for ch in s:
                counts[i, cix[ch]] += 1
        return np.array([len(s) for s in self.sets]), counts, np.ascontiguousarray(counts.T), cix

    def best(self, ps: str, threshold: float) -> tuple[float, int]:
        return _best_without_shared_word(ps, self.sets, *self._counts, threshold)


def _best_without_shared_word(ps, sets, set_lens, counts, by_char, cix, threshold=0.0) -> tuple[float, int]:
    """Exact best partial ratio of ``ps`` over all keys, pruned by upper bounds.

    A key of length ``m`` can reach at most ``200 * s / (m' + s)`` where
    ``m' = min(m, len(ps))`` and ``s`` is the shared character count capped at
    ``m'`` (any window's LCS is at most its shared characters and its width).
    Keys are visited by falling bound in chunks that double in size, and the
    search stops once no remaining key can reach the threshold and win.  Inside a chunk, a key shorter
    than ``ps`` gets a per-window bound from prefix character counts, and only
    windows whose bound can still win are scored exactly.
    """
    n = len(ps)
    k = counts.shape[1]
    codes = np.array([cix.get(ch, -1) for ch in ps], dtype=np.int64)
    onehot = np.zeros((n + 1, k), dtype=np.int32)
    valid = np.nonzero(codes >= 0)[0]
    onehot[valid + 1, codes[valid]] = 1
    prefix = np.cumsum(onehot, axis=0)
    shared = np.zeros(len(sets), dtype=np.int32)
    for j in np.flatnonzero(prefix[-1]):
        shared += np.minimum(by_char[j], prefix[-1][j])
    m = np.minimum(set_lens, n)
    s = np.minimum(shared, m)
    bound = np.where(m + s > 0, 200.0 * s / np.maximum(m + s, 1), 0.0)
    rest = np.arange(len(sets))
    spans: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    # The place after the last key: every key that reaches the threshold comes first.
    best_s, best_i = threshold, len(sets)
    size = CHUNK
    while True:
        rest = rest[(bound[rest] > best_s) | ((bound[rest] == best_s) & (rest < best_i))]
        if not len(rest):
            break
        chosen = np.ones(len(rest), dtype=bool)
        if len(rest) > size:
            chosen[np.argpartition(-bound[rest], size)[size:]] = False
        chunk, rest = rest[chosen], rest[~chosen]
        size *= 2
        scores: dict[int, float] = {}
        short = chunk[set_lens[chunk] < n]
        longer = chunk[set_lens[chunk] >= n].tolist()
        bit_keys, row_bit, row_start, row_end = [], [], [], []
        for length in np.unique(set_lens[short]).tolist():
            idx = short[set_lens[short] == length]
            if length not in spans:
                spans[length] = S.window_spans(int(length), n)
            starts, ends = spans[length]
            wc = prefix[ends] - prefix[starts]
            sh = np.minimum(wc[None, :, :], counts[idx][:, None, :]).sum(axis=2)
            width = ends - starts
            cap = 200.0 * np.minimum(sh, width[None, :]) / (length + width[None, :])
            keep = (cap > best_s) | ((cap == best_s) & (idx[:, None] < best_i))
            for r in np.flatnonzero(keep.any(axis=1)).tolist():
                bit_keys.append(int(idx[r]))
                row_bit.append(np.full(int(keep[r].sum()), len(bit_keys) - 1))
                row_start.append(starts[keep[r]])
                row_end.append(ends[keep[r]])
        if bit_keys:
            rb = np.concatenate(row_bit)
            st = np.concatenate(row_start)
            en = np.concatenate(row_end)
            lcs = S.window_lcs([sets[i] for i in bit_keys], rb, ps, st, en)
            lens = set_lens[np.array(bit_keys)][rb]
            ratio = 200.0 * lcs / (lens + (en - st))
            per_key = np.full(len(bit_keys), -1.0)
            np.maximum.at(per_key, rb, ratio)
            scores.update(zip(bit_keys, per_key.tolist()))
        if longer:
            scores.update(zip(longer, S.partial_ratio_longer(ps, [sets[i] for i in longer]).tolist()))
        for i in sorted(scores):
            sc = scores[i]
            if sc > best_s or (sc == best_s and i < best_i):
                best_s, best_i = sc, i
    return best_s, best_i if best_i < len(sets) else -1


def partial_token_best(probes: DataFrame, cands: DataFrame, threshold: float = 0.0) -> DataFrame:
    """The best candidate of each probe that has one at or above ``threshold``."""
    scorer = partial(partial_token_scorer, threshold=threshold) if threshold else partial_token_scorer
    return tiled_best(probes, cands, "pkey", "ckey", scorer, probe_tile=PROBE_TILE, cand_tile=CANDIDATE_TILE)


def partial_token_account_link(cases: DataFrame, accounts: DataFrame, threshold: float = 90.0, links_only: bool = False) -> DataFrame:
    """Raw typed account name against company keys by partial token set.

    ``links_only`` as in ``token_sort_account_link``.
    """
    v = case_versions(cases, "AccountId", "Account_Name__c").where(
        T.is_blank("AccountId") & ~T.is_blank("Account_Name__c"))
    v = _probe_table(v.withColumn("_probe", F.col("Account_Name__c")))
    cands = account_key_candidates(accounts, T.company_key)
    best = partial_token_best(v.select(F.col("_probe").alias("pkey")).distinct(), cands.select("ckey", "ord"),
                              threshold if links_only else 0.0)
    return _link(v, "_probe", cands, best, threshold, "account_id")


def mention_account_link(cases: DataFrame, accounts: DataFrame, threshold: float = 85.0, links_only: bool = False) -> DataFrame:
    """An account named anywhere in the normalized free text; ``links_only`` as in ``token_sort_account_link``."""
    v = case_versions(cases, "AccountId", "Email_Summary__c", "Subject", "Description").where(T.is_blank("AccountId"))
    v = v.withColumn("_probe", T.normalize_text(T.combine_text("Email_Summary__c", "Subject", "Description")))
    v = _probe_table(v.where(F.col("_probe") != F.lit("")))
    cands = account_key_candidates(accounts, T.company_key)
    best = partial_token_best(v.select(F.col("_probe").alias("pkey")).distinct(), cands.select("ckey", "ord"),
                              threshold if links_only else 0.0)
    return _link(v, "_probe", cands, best, threshold, "account_id")
