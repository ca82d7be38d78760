"""DataFrame-to-DataFrame operators over daily series.

Every series operator takes ``keys``, the columns that identify a series;
``keys=[]`` is one series of everything. Series rows carry ``ds`` (DATE) and
``y`` (the amount).
"""
