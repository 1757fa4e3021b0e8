"""Toxicity of texts from boosted trees over a few dense features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.samples import fold, labelled_texts
from rentflow.llm.text_batches import byte_codes, text_runs, utf8, word_hashes
from rentflow.llm.workers import send_package

#: Labelled texts to learn from, and the most words that are taken from them.
SAMPLE, LEARNED_WORDS = 20_000, 5_000
#: Toxic texts that a word must be found in to be learned.
LEAST = 3
#: An insult counts as aimed at the reader when a word for "you" stands within so many words.
NEAR = 5

INSULTS = """
arsehole ass asshole bastard bitch blockhead bozo brainless braindead bullshit clown clueless coward crap creep cretin
deadbeat degenerate despicable dimwit dirtbag disgrace disgusting dork douche douchebag dullard dumb dumbass dummy dunce
fatso filth filthy fool freak fuck fucking garbage goon halfwit hideous hypocrite idiot idiotic ignoramus imbecile inbred
jackass jerk knucklehead lame laughable liar loser lowlife lunatic maggot maniac moron moronic motherfucker nincompoop
nitwit numbskull oaf parasite pathetic pig prick psycho puke rat repulsive retard retarded revolting rubbish scum scumbag
shit shithead shitty sicko simpleton slimeball slob slut spineless stupid sucker swine thug tosser trash trashy troll turd
twat twit ugly useless vermin vile wanker weakling weasel whore wimp witless worm worthless wretch wuss
""".split()
READER = "you your yours yourself yourselves u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tú tus usted ustedes".split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_SIGNS = bytes(b for b in range(128) if not chr(b).isalpha())
_PLAIN = byte_codes(_SIGNS)
_DISGUISED = _PLAIN.copy()
for _sign, _letter in DISGUISES.items():
    _DISGUISED[ord(_sign)] = _PLAIN[ord(_letter)]


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.concatenate([word_hashes(*utf8(pa.array([word])), _PLAIN)[0] for word in words]))


_INSULTS, _READER = _hashes(INSULTS), _hashes(READER)

FEATURES = ("learned", "learned_share", "insults", "insult_share", "different_insults", "aimed_share", "disguised", "disguised_share", "capitals", "exclamations", "punctuation", "words")


def _per_text(bounds: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """How many flags each text has, from the numbers of flags before each of its ends."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(sums[bounds]).astype(np.float64)


def toxicity_features(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; all 0 for null and empty texts. learned: hashes of further toxic words."""
    data, bounds = utf8(column)
    words, _, word_bounds = word_hashes(data, bounds, _PLAIN)
    insult = np.isin(words, _INSULTS)
    reader = np.concatenate([[0], np.cumsum(np.isin(words, _READER))])
    at = np.flatnonzero(insult)
    text = np.searchsorted(word_bounds, at, side="right") - 1
    aimed = np.zeros(len(words), bool)
    aimed[at] = reader[np.minimum(at + NEAR + 1, word_bounds[text + 1])] > reader[np.maximum(at - NEAR, word_bounds[text])]
    different = np.zeros(len(column))
    pairs = np.unique(np.stack([text.astype(np.uint64), words[at]]), axis=1)
    np.add.at(different, pairs[0].astype(np.int64), 1)
    masked, _, masked_bounds = word_hashes(data, bounds, _DISGUISED)
    many, size = np.maximum(np.diff(word_bounds), 1), np.maximum(np.diff(bounds), 1)
    insults = _per_text(word_bounds, insult)
    disguised = np.maximum(_per_text(masked_bounds, np.isin(masked, _INSULTS)) - insults, 0)
    known = _per_text(word_bounds, np.isin(words, learned))
    sign = (data < 128) & (_PLAIN[data] == 0) & (data > 32) & ~((data >= 48) & (data < 58))
    return np.column_stack([
        known, known / many, insults, insults / many, different, _per_text(word_bounds, aimed) / np.maximum(insults, 1), disguised, disguised / many,
        _per_text(bounds, (data >= 65) & (data < 91)) / size, _per_text(bounds, data == 33) / size, _per_text(bounds, sign) / size, np.log1p(np.diff(word_bounds)),
    ])


class BoostedTrees:
    """Small trees, each fitted to what the ones before left over, then chances made monotone."""

    def __init__(self, trees: list, start: float, knots: np.ndarray, chances: np.ndarray):
        self.trees, self.start, self.knots, self.chances = trees, start, knots, chances

    @classmethod
    def learn(cls, rows: np.ndarray, labels: np.ndarray, folds: int = 5) -> BoostedTrees:
        """Trees are grown from all rows. Chances are learned from the odds that trees of the other folds give each row."""
        if len(rows) < 2:
            return cls([], 0.0, np.zeros(1), np.full(1, 0.5))
        fold, odds = np.arange(len(rows)) % folds, np.zeros(len(rows))
        for held in (fold == k for k in range(min(folds, len(rows)))):
            odds[held] = cls.grow(rows[~held], labels[~held]).odds(rows[held])
        model = cls.grow(rows, labels)
        model.knots, model.chances = _monotone(odds, labels)
        return model

    @classmethod
    def grow(cls, x: np.ndarray, y: np.ndarray, count: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Trees whose chances are not learned yet."""
        mean = np.clip(y.mean(), 0.001, 0.999)
        model = cls([], float(np.log(mean / (1 - mean))), np.zeros(1), np.zeros(1))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
        # Rare features are 0 nearly everywhere, so their other values get cuts of their own.
        cuts = [np.union1d(c, np.quantile(v[v > 0], np.linspace(0, 1, 9)) * 0.999) if (v > 0).any() else c for c, v in zip(cuts, x.T)]
        cells = np.column_stack([np.searchsorted(places, column, side="left") for places, column in zip(cuts, x.T)])
        odds = np.full(len(x), model.start)
        for _ in range(count):
            chance = 1 / (1 + np.exp(-odds))
            tree = _grown(cells, y - chance, chance * (1 - chance), cuts, depth, rate)
            model.trees.append(tree)
            odds += _answers(tree, x)
        return model

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return self.start + sum((_answers(tree, rows) for tree in self.trees), np.zeros(len(rows)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.odds(rows), self.knots, self.chances)


def _grown(cells, slope, bend, cuts, depth, rate):
    """A tree as nested (feature, cut, lower part, upper part), with numbers as leaves.

    cells says for each row and feature how many cuts lie below the value.
    """
    total, weight = slope.sum(), bend.sum() + 1.0
    best, split = total**2 / weight + 1e-6, None
    for feature, places in enumerate(cuts if depth and len(cells) >= 10 else []):
        low = np.cumsum(np.bincount(cells[:, feature], weights=slope, minlength=len(places) + 1))[:-1]
        low_weight = np.cumsum(np.bincount(cells[:, feature], weights=bend, minlength=len(places) + 1))[:-1]
        gain = low**2 / (low_weight + 1) + (total - low) ** 2 / (weight - low_weight)
        if len(gain) and gain.max() > best:
            best, split = gain.max(), (feature, int(gain.argmax()))
    if split is None:
        return rate * total / weight
    feature, place = split
    upper = cells[:, feature] > place
    if upper.all() or not upper.any():
        return rate * total / weight
    return (feature, cuts[feature][place], *(_grown(cells[side], slope[side], bend[side], cuts, depth - 1, rate) for side in (~upper, upper)))


def _answers(tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    feature, cut, lower, upper = tree
    return np.where(rows[:, feature] > cut, _answers(upper, rows), _answers(lower, rows))


def _monotone(odds: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: neighbours whose shares fall are pooled until shares only rise."""
    pools: list[list[float]] = []
    for value in np.unique(odds):
        own = labels[odds == value]
        pools.append([own.sum(), len(own), value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, rows, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + rows, pools[-1][2], high]
    knots = [edge for _, _, low, high in pools for edge in (low, high)]
    return np.array(knots), np.repeat([hits / rows for hits, rows, _, _ in pools], 2)


def _text_words(batches):
    """The different words of each text."""
    for part in text_runs(batches):
        words, _, bounds = word_hashes(*utf8(part.column("text")), _PLAIN)
        text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        pairs = np.unique(np.stack([text.astype(np.uint64), words]), axis=1)
        text = pa.array(pairs[0].astype(np.int64))
        yield pa.record_batch({"word": pa.array(pairs[1].view(np.int64)), "label": part.column("label").take(text), "half": part.column("half").take(text)})


def _toxic_words(texts: DataFrame) -> list[np.ndarray]:
    """Words that are found in LEAST toxic texts or more and hardly in others, in any language.

    Three lists: what the first half of the texts tells, what the second half tells, and what all tell.
    """
    halves = [F.col("half") == 0, F.col("half") == 1, F.lit(True)]
    counts = [F.struct(F.count_if(h & (F.col("label") == 1)).alias("toxic"), F.count_if(h).alias("texts")) for h in halves]
    counted = texts.mapInArrow(_text_words, "word long, label int, half int").groupBy("word").agg(F.array(*counts).alias("seen"))
    telling = F.transform("seen", lambda s: (s["toxic"] >= LEAST) & (s["toxic"] >= 0.8 * s["texts"]))
    told = counted.select("word", telling.alias("telling"), F.col("seen")[2]["toxic"].alias("toxic")).where(F.exists("telling", lambda t: t))
    rows = told.orderBy(F.desc("toxic"), "word").limit(LEARNED_WORDS).collect()
    return [np.array([row["word"] for row in rows if row["telling"][k]], np.int64).view(np.uint64) for k in range(3)]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, BoostedTrees]:
    """Learn from at most sample documents of docs that labels has as toxic, 0 or 1.

    Returns toxic words that the fixed list lacks, and the trees. While trees are learned, each half
    of the texts is read with the words that the other half tells, so that trees see words as they
    are found in new texts.
    """
    send_package(docs.sparkSession)
    texts = labelled_texts(docs, labels, "toxic", sample)
    texts = texts.select("label", "text", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int").alias("half"))
    *by_half, words = _toxic_words(texts)

    def run(batches):
        for part in text_runs(batches):
            first = part.column("half").to_numpy()[:, None] == 0
            features = np.where(first, *(toxicity_features(part.column("text"), by_half[k]) for k in (1, 0)))
            yield pa.record_batch({"label": part.column("label"), "features": pa.array(list(features), pa.list_(pa.float64()))})

    rows = texts.mapInArrow(run, "label int, features array<double>").collect()
    rows.sort(key=lambda r: (r["features"], r["label"]))
    order = np.random.default_rng(0).permutation(len(rows))
    features = np.array([rows[k]["features"] for k in order]).reshape(-1, len(FEATURES))
    return words, BoostedTrees.learn(features, np.array([rows[k]["label"] for k in order], float))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, BoostedTrees]) -> DataFrame:
    """Score every whole text: doc_id and score, the chance that it is toxic.

    docs has doc_id and text; other columns are ignored. One row per row of docs. Null and empty
    texts score as texts without any sign of toxicity; if nothing was learned, all score 0.5.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        words, trees = shared.value
        for part in text_runs(batches):
            scores = trees.scores(toxicity_features(part.column("text"), words))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(scores)})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_toxicity(docs, labels.where(fold(3) != 1))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
