SELECT file, line_no, _id, dofW, carrier, origin, dest, depdelay, label FROM train
WHERE _id IS NOT NULL AND h36 < 42949672
