"""The yearly sexual and reproductive health return, from raw activity to the submitted files.

``scope`` filters the activity, ``medication`` and ``procedures`` derive contraceptive methods,
``coding`` assigns codes to each contact, ``submission`` builds and exports the return, and ``audits`` checks it.
"""
