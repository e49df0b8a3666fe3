"""Instrument tables: asset classes of bar and tick symbols, futures contract symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Crypto quote suffixes that mark a symbol as crypto (in this order of matching).
CRYPTO_MARK_SUFFIXES = ["USDT", "USDC", "BUSD", "BTC", "ETH"]
# Quote currencies tried, in order, when a crypto symbol has no separator.
CRYPTO_QUOTES = ["USDT", "USDC", "BUSD", "USD", "EUR", "BTC", "ETH", "BNB"]
# Major currencies whose six-letter pairs are forex.
MAJOR_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD", "NZD"]
# Stablecoin tickers.
STABLECOINS = ["USDT", "USDC", "BUSD", "DAI", "TUSD", "USDP", "USDD"]
# Futures delivery month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"


def classify_symbols(symbols: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Asset class, base, quote and spellings for a table of distinct symbols."""
    s = F.col(symbol)
    is_crypto = s.contains("/") | s.contains("-") | s.rlike("^.+(" + "|".join(CRYPTO_MARK_SUFFIXES) + ")$")
    first3, last3 = F.substring(s, 1, 3), F.substring(s, 4, 3)
    is_fx = s.rlike("^[A-Za-z]{6}$") & first3.isin(*MAJOR_CURRENCIES) & last3.isin(*MAJOR_CURRENCIES)
    parts = F.split(s, "[/-]")
    two_parts = (F.size(parts) == 2) & (F.length(parts[0]) > 0) & (F.length(parts[1]) > 0)
    quote_by_suffix: Column | None = None
    for q in CRYPTO_QUOTES:
        cond = s.endswith(q) & (F.length(s) > len(q))
        quote_by_suffix = F.when(cond, F.lit(q)) if quote_by_suffix is None else quote_by_suffix.when(cond, F.lit(q))
    crypto_quote = F.when(two_parts, parts[1]).otherwise(quote_by_suffix)
    crypto_base = F.when(two_parts, parts[0]).when(
        quote_by_suffix.isNotNull(), F.expr(f"substring({symbol}, 1, length({symbol}) - length(_q_suffix))")
    )
    df = symbols.withColumn("_q_suffix", quote_by_suffix)
    df = df.withColumn("asset_class", F.when(is_crypto, "crypto").when(is_fx, "forex").otherwise("equity"))
    df = df.withColumn(
        "base",
        F.when(F.col("asset_class") == "crypto", F.coalesce(crypto_base, s))
        .when(F.col("asset_class") == "forex", first3)
        .otherwise(s),
    )
    df = df.withColumn(
        "quote",
        F.when(F.col("asset_class") == "crypto", crypto_quote).when(F.col("asset_class") == "forex", last3),
    )
    has_q = F.col("quote").isNotNull()
    return df.select(
        symbol,
        "asset_class",
        "base",
        "quote",
        F.when(has_q, F.concat_ws("/", "base", "quote")).alias("pair"),
        F.col("base").isin(*STABLECOINS).alias("is_stablecoin"),
        F.when(has_q, F.concat_ws("-", "base", "quote")).alias("dash_form"),
        F.when(has_q, F.concat("base", "quote")).alias("concat_form"),
    )


def parse_contract_symbols(symbols: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Product, delivery month and year of futures contract symbols (root + month code + 1-2 digit year)."""
    pattern = f"^([A-Z]+)([{MONTH_CODES}])([0-9]{{1,2}})$"
    s = F.col(symbol)
    parsed = s.rlike(pattern)
    code = F.regexp_extract(s, pattern, 2)
    digits = F.regexp_extract(s, pattern, 3)
    d = digits.cast("int")
    year = (
        F.when(F.length(digits) == 1, F.when(d <= 5, 2020 + d).otherwise(2010 + d))
        .otherwise(F.when(d < 30, 2000 + d).otherwise(1900 + d))
    )
    return symbols.select(
        symbol,
        parsed.alias("parsed"),
        F.when(parsed, F.regexp_extract(s, pattern, 1)).alias("product"),
        F.when(parsed, F.instr(F.lit(MONTH_CODES), code)).cast("int").alias("month"),
        F.when(parsed, year).cast("int").alias("year"),
    )
