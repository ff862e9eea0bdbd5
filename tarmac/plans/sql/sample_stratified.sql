SELECT file, line_no, _id, label FROM downsample
