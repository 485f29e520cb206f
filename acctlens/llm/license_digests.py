"""Precomputed digests of licences too long to embed as full text, keyed by SPDX identifier."""

# Output of ``licenses.digest_licenses`` for each published text. Licences with an appendix have
# three digests: the full text, then the text truncated after and before
# "END OF TERMS AND CONDITIONS".
FULL_TEXT_DIGESTS = {
    "Apache-2.0": (
        "5d28cf37260c57b6623dd827c52110418fe39417a4a31d9cce65f1a639354aa6",
        "966648c0a7a61b8c31cd1d068936c062803c5c720cfcbe564fff8eeb3f282e39",
        "1da9574038562cd76f898043cd3c052e8b8ec94d5ac3f799ae7ccc6b24cf25d0",
    ),
    "Artistic-1.0-Perl": (
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    "CC0-1.0": ("3f567d78010e4ba3553e4187b86be2e268116e194f68e2cad6e9236c7e1c2cef",),
    "GFDL-1.2-only": (
        "10eb9adf798b1aa038427068f9ce1e826233a57ca6802f96b86ada77439c1b42",
    ),
    "GFDL-1.3-only": (
        "796977b435b71ba924f2c3497dd7363a713eb1d8b88e6672748d31eff83c6616",
    ),
    "GPL-1.0-only": (
        "5e58150ab5e861d5ad4e4c6053dd0733d2546cb0d56856d502be1b548f4c01c8",
        "4571627aeb5413e6827b72d297095544189e0a9f1410220cee1c099d6a08bcb5",
        "451027c1783543169d1e8d382739a8072b8fb298225f50c330ab23ec2e2628b3",
    ),
    "GPL-2.0-only": (
        "c5c95cc4807088e5e59751851833ff55cd00f8f61b76f71f93bb5b6b08b6556e",
        "b7cfa8113d3347077a003344c00a186d9bdf639d727ef0cc82502613a7e77034",
        "175438a8c345437a708928cdef6648efc5fda6b5bc5b298747110f847481bec3",
    ),
    "GPL-3.0-only": (
        "18910c21f635ac61c7212bfe0e3c03ca205ab6811342005c63dae2d8234b6c94",
        "bd848130663f61cf313c4ac0da1e3cafe177e250013ff1dbe80d3f6d04d66ddf",
        "74fa1cf7697a4dd5645c5e25810e383aec44157d75fb5e5224f9d055e7e1a522",
    ),
    "LGPL-2.0-only": (
        "d00ba603abae17ada13ff056197d683956220fcc32733d3650b9e333f8a816af",
        "e51910dfa420a1956d75db29810f74334443c6635cd800fc7c8cb37200f2b6df",
        "3dfd185b39670135cfdb13e7084d826a9642f75a415288aa789f16d2d05d591a",
    ),
    "LGPL-2.1-only": (
        "f440884fefee15ad019c3c63249e6aabec73d984e1be00e6cc7317bc8cd2b727",
        "852e2e70df97a9e67867c81c66f0907c4f2cb57dcf848f054c8af1841a41efc7",
        "24bb0361df1b550cd4efca706c003eb54fcae6d38993114bb3d15b2b6b95d8ba",
    ),
    "LGPL-3.0-only": (
        "6a1e21cb1f0adda77c68071a8eeadb804a92ffdcaa150c17f976711652333fa0",
    ),
    "MPL-1.1": ("da60f42e5f97091e33ae5ce135a5b1e789044eff05d724b51325f0d82d3d1fba",),
    "MPL-2.0": ("f189500ff203939073863b71646f518b2647cd542d5b7fb7ebe280836150fdfb",),
}
