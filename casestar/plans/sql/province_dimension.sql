SELECT DISTINCT kode_prov AS province_id, nama_prov AS province_name FROM case_reports
