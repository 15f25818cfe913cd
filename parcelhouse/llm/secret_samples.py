"""Generate synthetic training samples for the secret scanner when no labelled data is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.secret_scan import CHARACTER_CLASSES
from parcelhouse.llm.subsets import bounded_sample

# Common words in source code identifiers, config keys and URLs.
CODE_WORDS = """
    abstract access account action adapter add address api application archive array async attribute auth
    background base batch blog buffer build button by cache callback category change check child class client
    column command component config connection content context controller copy count create current data
    database date default delete description docs document download element enable entry environment error
    event exception export factory field file filter find first font form format from function get global group
    handler header height helper http id image import index info input instance interface item java json key
    layout length library link list listener load local manager map max message method model module name network
    new next node null number object of option order output package page parameter password path pointer policy
    product project property provider proxy public query queue read release remove request resource response
    result schema search secret server service session set size source src start state static status storage
    stream string system table test thread time to token type update url user util value version view width
    window with work write
""".split()

_WORDS_PER_IDENTIFIER = 4

# Characters that are repeated to form separator lines and placeholders.
_FILLER_CHARACTERS = "".join(CHARACTER_CLASSES).strip()


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 300, n_synthetic: int = 5000
) -> DataFrame:
    """Build a training set of `sample` strings with `is_random` labels.

    Negative samples are identifiers in common naming conventions, and runs of a single character. The
    identifiers are built from consecutive words in up to `max_documents` texts, so that the model learns the
    corpus's languages, and from `n_synthetic` phrases sampled from `CODE_WORDS`. Positive samples are
    `n_synthetic` hash digests, each in several common key encodings.
    """
    texts = bounded_sample(docs.select("text"), max_documents)
    phrase_pattern = rf"(?<![\pL\d])[A-Za-z][a-z]*(?: [a-z]+){{{_WORDS_PER_IDENTIFIER - 1}}}(?![\pL\d])"
    phrases = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )

    seeds = docs.sparkSession.range(n_synthetic)
    word_indices = (
        F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(CODE_WORDS)))
        for i in range(_WORDS_PER_IDENTIFIER)
    )
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    phrases = phrases.union(
        seeds.select(F.concat_ws(" ", *(vocabulary[index] for index in word_indices)))
    )

    identifiers = phrases.select(
        F.explode(_identifier_variants(F.lower("phrase"))).alias("sample"),
        F.lit(False).alias("is_random"),
    )
    keys = seeds.select(
        F.explode(_key_encodings(F.sha2(F.col("id").cast("string"), 512))), F.lit(True)
    )
    return identifiers.union(keys)


def _identifier_variants(phrase: Column) -> Column:
    phrase_hash = F.pmod(F.xxhash64(phrase), F.lit(2100))
    return F.array(
        F.replace(F.initcap(phrase), F.lit(" ")),
        F.replace(phrase, F.lit(" ")),
        F.translate(phrase, " ", "_"),
        F.upper(F.translate(phrase, " ", "_")),
        F.concat(F.translate(phrase, " ", "/"), F.lit("/v"), phrase_hash % 10),
        F.concat(
            F.translate(phrase, " ", "-"),
            F.format_string("-%d-%02d", phrase_hash, phrase_hash % 31),
        ),
        F.repeat(
            F.substr(
                F.lit(_FILLER_CHARACTERS),
                phrase_hash % len(_FILLER_CHARACTERS) + 1,
                F.lit(1),
            ),
            8,
        ),
    )


def _key_encodings(hex_digest: Column) -> Column:
    base64 = F.regexp_replace(F.base64(F.unhex(hex_digest)), r"[\s=]", "")
    base62 = F.translate(base64, "+/", "")
    keys = (
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
    )
    single_case_keys = (
        F.regexp_replace(base62, case_pattern, "")
        for case_pattern in ("[A-Z]", "[a-z]")
    )
    return F.array(*(F.substring(key, 1, 40) for key in (*keys, *single_case_keys)))
