"""Column expressions: Java-compatible word split and whitespace tokens
(``text``), strict ``yyyyMMdd`` dates and time-zone independent calendar parts
(``dates``), truncated means, rating validity and report number formats
(``numbers``)."""
