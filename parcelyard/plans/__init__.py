"""Ready-made queries. Each takes a session and the folder of the shop's tables, or a ``Shop``.

A query that has to write something does so in a new workspace in the cluster's shared folder, so
it always starts from the tables as they are stored and never changes them. To keep the effects,
run the job or stream itself in a workspace of your own.
"""
