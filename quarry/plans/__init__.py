"""Named jobs over the project's tables; each is a function ``(spark, data_dir) -> DataFrame``.

``wine`` and ``wine_profile`` (sales and production sheets), ``corpus`` (text lines),
``campaigns`` (crowdfunding campaigns), ``cover`` (forest plots), ``crawl`` (stored web
pages), ``api`` (saved JSON API responses) and ``sheets`` (fee and population sheets).
"""
