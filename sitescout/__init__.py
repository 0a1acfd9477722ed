"""sitescout: site-prospecting analytics on Spark.

Turns landed registry, directory, place, carrier, generator, map, permit, bid
and CRM tables into cleaned entities, matches, signals, rule scores, quality
reports, BI extracts and CRM outbox rows. Column functions live in
``functions``, DataFrame operators in ``operators``, source conformers in
``sources``, ready-made jobs in ``plans`` and incremental jobs in ``streaming``.
"""
