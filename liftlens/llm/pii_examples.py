"""A small labelled table of personal data in forms that plain rules leave out.

Every number and address here is made up. Each form stands in several contexts, so that the
random field learns forms and contexts apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Made-up personal data: telephone numbers without a country code, IPv6 addresses, card
#: numbers with unusual marks (their check digits are right) and e-mail addresses within a network.
FORMS = {
    "phone": ["(212) 555-0142", "212-555-0142", "212.555.0142", "(030) 555 0142", "030 5550142", "0171 555 0142", "01 55 50 14 20",
              "555-0142", "0049 30 5550142", "(212)555-0142", "212/555-0142", "030/5550142"],
    "ip": ["2001:db8::1", "fe80::1ff:fe23:4567:890a", "2001:db8:85a3:0:0:8a2e:370:7334", "2001:db8:0:1::17"],
    "card": ["4111.1111.1111.1111", "5555/5555/5555/4444", "3782_822463_10005"],
    "email": ["ana@localhost", "root@mailhost1", "j.doe@intranet"],
}
PERSONAL_CONTEXTS = [
    "call me at {} after work", "phone {}", "Tel.: {}, office", "my number is {}.", "reach us on {} or by post", "Contact: {}", "he wrote {} on the form",
    "she gave {} and left", "the user {} was seen", "please use {} today", "from {} to the server", "({})",
]

#: Numbers and marks that are nobody's personal data.
OTHER_FORMS = [
    "2024-05-01", "05/12/2024", "12.05.2024", "12:30", "12:30:45", "2024-05-01T12:30:00Z", "1999-2004", "$12.50", "1,234,567", "1.234.567,89", "3.5%", "1.2.3", "v2.10.4",
    "#123456", "978-0-306-40615-7", "123-145", "10-20", "42", "7", "2019", "123456", "1234567", "12345678", "1234567890", "1234567890123456", "1234 5678 9012 3456",
    "1234-5678-9012-3456", "52.5200 13.4050", "12 15 18 20", "100 200 300", "3 4", "20 000", "1 000 000", "@handle", "@", "a1b2c3d4e5f60718293a4b5c", "x86_64", "10:1", "4x4", "A4", "B-52",
    "0.001", "1e-5", "16:9", "192.168.1", "5th", "1980s", "12-inch", "100km", "3:2:1", "00:1a:2b", "(1)", "[12]", "(2019)", "1/2", "555", "12345-6789",
]
OTHER_CONTEXTS = ["about {} of them", "in {} there were", "order {} was sent", "the value {} is", "page {}, line", "since {}.", "at {} we met", "{} and more", "is {} or less", "call {} times",
                  "number {} of the list", "from {} on"]


def example_table(spark: SparkSession) -> DataFrame:
    """``text`` and its ``spans`` (kind, first, last) for every form in every context."""
    rows = [(context.format(form), []) for form in OTHER_FORMS for context in OTHER_CONTEXTS]
    for kind, forms in FORMS.items():
        for form in forms:
            for context in PERSONAL_CONTEXTS:
                first = context.index("{}")
                rows.append((context.format(form), [(kind, first, first + len(form))]))
    return spark.createDataFrame(rows, "text string, spans array<struct<kind: string, first: int, last: int>>")
