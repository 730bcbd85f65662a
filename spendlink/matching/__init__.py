"""Entity resolution: link free-text merchant names to CRM accounts within a market.

Throughout this package, ``names`` has one row per uppercased ``market`` and raw ``merchant_name``, and ``companies``
has one row per ``market`` and ``company_name``, with its ``crm_id``. Both are built by ``blocks``.
"""
