SELECT file, line_no, carrier_indexed, origin_indexed, dest_indexed, dofW_indexed FROM assembled
